"""Results of reports, rankings and audits over small made-up rows, worked out by hand."""

from __future__ import annotations

import datetime as dt
import gzip
import os

import pytest
from pyspark.sql import functions as F

from sightline.functions.columns import individual_count
from sightline.functions.geo import point_xy
from sightline.operators import conservation, quality, ranking, reports, spatial, taxonomy
from sightline.plans.enrich import clean_schema, stored_positions
from sightline.streaming import export_stream as streams


def clean_rows(spark, rows: list[dict]):
    """A clean table of made-up rows; columns that a row leaves out are null."""
    schema = clean_schema()
    return spark.createDataFrame([tuple({"export_row": i, "Antall": 1, **r}.get(c) for c in schema.names) for i, r in enumerate(rows)], schema)


ROWS = [
    {"Navn": "a", "Kategori": "NT", "Familie": "f", "Antall": 5, "Prioriterte_arter": "Ja", "Ansvarsarter": "Ja"},
    {"Navn": "a", "Kategori": "NT", "Familie": "f", "Antall": 1, "Prioriterte_arter": "Ja", "Ansvarsarter": "Ja"},
    {"Navn": "b", "Kategori": "CR", "Familie": "g", "Antall": 2},
    {"Navn": "c", "Kategori": "NT", "Familie": None, "Antall": 9},
    {"Navn": "c", "Kategori": "LC", "Familie": "f", "Antall": 1},  # a species with conflicting attributes
    {"Navn": None, "Kategori": "CR", "Antall": 50},
]


def test_ranking_groups_markers_and_boundaries(spark):
    ranked = ranking.species_ranking(clean_rows(spark, ROWS))
    found = [(r["x_position"], r["Navn"], r["Kategori"], r["Total"], r["group_total"], r["species_count"]) for r in ranked.orderBy("x_position").collect()]
    by_group = {}
    for position, name, category, total, group_total, count in found:
        by_group.setdefault(category, []).append((name, total, group_total, count))
    assert [f[:3] for f in found] == [(0, "b", "CR"), (1, "c", "NT"), (2, "a", "NT"), (3, "c", "LC")]
    assert by_group == {"CR": [("b", 2, 2, 1)], "NT": [("c", 10, 16, 2), ("a", 6, 16, 2)], "LC": [("c", 10, 10, 1)]}
    summary = {r["group_value"]: (r["GroupTotal"], r["SpeciesCount"], r["FirstSpecies"], r["LastSpecies"]) for r in ranking.group_summary(ranked).collect()}
    assert summary["NT"] == (16, 2, "c", "a")
    ends = ranking.group_boundaries(ranked).collect()
    assert len(ends) == 2 and all(r["separator_position"] == r["last_position"] + 0.5 and r["last_position"] < 3 for r in ends)
    assert sorted(r["group_value"] for r in ranking.present_groups(ranked).collect()) == ["CR", "LC", "NT"]
    markers = sorted((r["Navn"], r["Status"], r["marker_rank"], r["y_pos"]) for r in ranking.management_markers(ranked).collect())
    assert markers == [("a", "Ansvarsarter", 1, 6.5), ("a", "Prioriterte arter", 2, 7.0)]
    mean = ranking.species_ranking(clean_rows(spark, ROWS), "mean", "Familie").where("Navn = 'c'").select("Total").distinct().collect()
    assert [r[0] for r in mean] == [5.0]


def test_species_report_takes_flags_of_the_first_row(spark):
    day = dt.date(2020, 2, 29)
    rows = [{"Navn": "a", "Kategori": "LC", "Verdi_M1941": "Noe verdi", "Observert_dato": day, "Ansvarsarter": "Ja", "Antall": None},
            {"Navn": "a", "Kategori": "VU", "Verdi_M1941": "Stor verdi", "Observert_dato": day.replace(month=1, year=2018), "Prioriterte_arter": "Ja",
             "Andre_spesielt_hensynskrevende_arter": "Ja", "Antall": 3, "Atferd": "reproductive"}]
    row = reports.species_report(clean_rows(spark, rows)).collect()[0]
    assert (row["Kategori"], row["Ovrige_kategorier"], row["Maneder"], row["Ar_periode"]) == ("VU", "Hensynskrevende, Prioritert", "Jan, Feb", "2018-2020")
    assert (row["Observasjoner"], row["Individer"], row["Gj_snitt_individer"], row["Reproduksjon"]) == (2, 3, 3.0, 1)


def test_counts_and_coordinates_that_are_no_numbers(spark):
    read = lambda t: spark.createDataFrame([(t,)], "c string").select(individual_count(F.col("c"))).first()[0]
    assert [read(t) for t in (None, "7", "3/1", "2,5", "7.9")] == [1, 7, 3, 2, 7]
    for text in ("7d", "5f", "NaN", "Infinity", "", "x"):
        with pytest.raises(Exception, match="unreadable individualCount"):
            read(text)
    points = spark.createDataFrame([("POINT (12.5 x)",), ("POINT (x -3)",), ("POINT (1 2abc)",), ("POINT (1 2)",)], "g string")
    assert [tuple(r) for r in points.select(*point_xy(F.col("g"))).collect()] == [(12.5, None), (None, -3.0), (1.0, None), (1.0, 2.0)]


def test_a_species_without_any_name_is_absent_from_the_mapping(spark):
    missing = spark.createDataFrame([(None,), ("Aa bb",)], "Art string")
    fixes = spark.createDataFrame([("Aa bb", "navn")], "Art string, Navn string")
    assert [tuple(r) for r in quality.name_mapping_check(missing, fixes).collect()] == [("absent", None)]


def test_category_points(spark):
    rows = [{"latitude": 1.0, "longitude": 2.0, "Antall": n} for n in (100, 25, 0, None)] + [{"latitude": 1.0, "Antall": 900}]
    assert [r["marker_size"] for r in reports.category_points(clean_rows(spark, rows)).orderBy("export_row").collect()] == [100, 50, 0, 0]


def test_criteria_conflicts(spark):
    seen = spark.createDataFrame([("1", "a"), ("1", "a"), ("1", "b"), ("2", "b"), (None, "b"), ("3", "c"), ("4", None)],
                                 "validScientificNameId string, validScientificName string")
    rows = [(1, "a"), (2, "a"), (2, "a"), (3, "c"), (4, "z"), (None, "b"), (9, None)]
    found = conservation.criteria_conflicts(seen, spark.createDataFrame(rows, "vitenskapelig_navn_id long, vitenskapelig_navn string"))
    assert sorted(map(tuple, found.collect())) == [(1, "a", 3, 2), (2, "a", 1, 2)]


def test_fetch_failures(spark):
    # Made-up answers of a taxonomy service.
    answers = [(1, "species", 10, 500, None), (2, "species", 10, 200, '{"a": 1}'), (3, "species", 11, 200, "{}"), (4, "family", 11, 503, '{"a": 1}'),
               (5, "order", 12, None, None), (6, "order", 12, 200, "[1]"), (7, "order", 13, 200, "no document"), (8, "order", 13, None, None)]
    requests = spark.createDataFrame(answers, "request_id long, role string, scientificNameId long, http_status int, body string").withColumn(
        "requested_at", F.lit("2024-01-01").cast("timestamp_ntz"))
    assert sorted(map(tuple, taxonomy.fetch_failures(requests).collect()), key=str) == [
        ("family", 11, 1, 503, "error"), ("order", 12, 2, 200, "empty"), ("order", 13, 2, None, "error"), ("species", 11, 1, 200, "empty")]


def test_polygon_values(spark):
    pairs = spark.createDataFrame([(1, "a", "Noe verdi"), (1, "b", "Stor verdi"), (1, "b", "Stor verdi"), (1, None, "Stor verdi"), (2, "a", "annet")],
                                  "OBJECTID long, Art string, Verdi_M1941 string")
    polys = spark.createDataFrame([(1, 4), (2, None), (3, 5)], "OBJECTID long, ecotype int")
    assert sorted(map(tuple, spatial.polygon_values(pairs, polys).collect())) == [
        (1, 4, "Stor verdi", 1, 2, 4), (2, None, "annet", 1, 1, 1), (3, 5, None, 0, 0, 0)]


def test_selected_positions(spark):
    clean = spark.createDataFrame([(0, 1.0, 1.0), (1, 5.0, 5.0), (2, 2.0, 0.0), (3, None, None)], "position long, longitude double, latitude double")
    square = [(0.0, 0.0), (2.0, 0.0), (2.0, 2.0), (0.0, 2.0)]
    rows = [(1, square, [0, 0, 1, None]), (2, [*square, square[0]], None), (3, square[:2], [3]), (4, [square[0], square[1], square[0]], []),
            (5, [*square, None], None), (6, None, None)]
    found = spatial.selected_positions(clean, spark.createDataFrame(
        rows, "selection_id long, region array<struct<longitude:double,latitude:double>>, positions array<long>"))
    assert sorted(tuple(r) for r in found.where("position is not null").collect()) == [(1, 0), (1, 1), (1, 2), (2, 0), (2, 2), (3, 3)]


def test_picked_rows_bring_their_columns_once_per_selection(spark):
    clean = spark.createDataFrame([(0, 1.0, 1.0, "a"), (1, 5.0, 5.0, None), (2, 2.0, 0.0, "b")], "position long, longitude double, latitude double, Navn string")
    square = [(0.0, 0.0), (2.0, 0.0), (2.0, 2.0), (0.0, 2.0)]
    # Two rows share an id and a polygon, and one has no id; position 9 is outside the table.
    rows = [(1, square, [0, 1, 9]), (1, square, [1]), (None, square, [2, 2, 1])]
    found = spatial.selected_positions(clean, spark.createDataFrame(
        rows, "selection_id long, region array<struct<longitude:double,latitude:double>>, positions array<long>"), ["Navn"])
    assert sorted(map(tuple, found.select("selection_id", "position", "Navn").collect()), key=str) == [
        (1, 0, "a"), (1, 1, None), (1, 2, "b"), (None, 0, "a"), (None, 1, None), (None, 2, "b")]


@pytest.mark.parametrize("as_folder", [False, True])
def test_streams_read_a_file_or_a_folder_of_files(spark, scratch, as_folder):
    path = os.path.join(scratch, "observations.parquet")
    stamp = dt.datetime(2020, 5, 1)
    rows = spark.createDataFrame([(i, "SE", stamp.replace(year=2000 + i), "Aa bb", "Øy") for i in range(6)],
                                 "export_row long, category string, dateTimeCollected timestamp_ntz, validScientificName string, municipality string")
    if as_folder:
        rows.where("export_row < 3").write.parquet(path)
        rows.where("export_row >= 3").write.mode("append").parquet(path)
    else:
        rows.toPandas().to_parquet(path, coerce_timestamps="us")
    assert sorted(r["export_row"] for r in streams.export_stream(spark, scratch).collect()) == list(range(6))
    watch = [tuple(r) for r in streams.alien_species_watch(spark, scratch).collect()]
    assert watch == [("Øy", "Aa bb", dt.date(2000, 5, 1), dt.date(2005, 5, 1), 6)]


def test_stored_positions_follow_the_files(spark, scratch):
    spark.range(100).withColumnRenamed("id", "v").orderBy(F.desc("v")).write.parquet(f"{scratch}/sorted")
    found = stored_positions(spark.read.parquet(f"{scratch}/sorted")).collect()
    assert sorted((r["position"], r["v"]) for r in found) == [(i, 99 - i) for i in range(100)]
