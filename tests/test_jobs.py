"""The enrichment job, row positions, CSV ingest, TSV export and the overlay, on rows
built here and on the stored test tables."""

from __future__ import annotations

import csv
import glob
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sightline.operators import density
from sightline.operators.quality import ContractError
from sightline.plans import enrich
from sightline.plans import queries as q
from sightline.plans.enrich import CLEAN_COLUMNS, run_enrichment
from sightline.session import with_positions
from sightline.sources import tables


def inputs(spark, folder):
    return (tables.observations(spark, folder), tables.taxon_payloads(spark, folder),
            tables.conservation_criteria(spark, folder), tables.name_fixes(spark, folder))


def test_positions_match_a_single_window(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"), (F.col("id") % 3).alias("g"))
    df = df.repartition(13)
    got = with_positions(df, [F.col("g"), F.col("k")]).select("k", "g", "position")
    want = df.select("k", "g", (F.row_number().over(Window.orderBy("g", "k")) - 1).alias("position"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_enrichment_job_writes_clean_table_in_priority_order(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    out = os.path.join(scratch, "clean")
    result = run_enrichment(*inputs(spark, folder), output=out)
    assert result.table.columns == ["export_row", *CLEAN_COLUMNS]
    written = [r["export_row"] for r in spark.read.parquet(out).collect()]
    ordered = [r["export_row"] for r in q.priority_sort(spark, folder).orderBy("position").collect()]
    assert written == ordered
    assert result.summary["rows"] == len(written) == result.audit["kept"]


def test_enrichment_job_with_nothing_kept_writes_typed_empty_table(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    out = os.path.join(scratch, "empty")
    result = run_enrichment(*inputs(spark, folder), output=out, filter_year=2999)
    assert result.table.count() == 0
    assert result.table.columns == ["export_row", *CLEAN_COLUMNS]
    assert dict(result.table.dtypes)["Observert_dato"] == "date"


def test_checks_read_the_export_once(spark, data_root, monkeypatch):
    obs, docs, _, names = inputs(spark, os.path.join(data_root, "sf0.001"))
    read, attach = [], enrich.with_taxonomy
    monkeypatch.setattr(enrich, "with_taxonomy", lambda rows, *rest: read.append(rows.inputFiles()) or attach(rows, *rest))
    enrich.validate_inputs(obs, docs, names)
    assert read == [[]]


def test_checks_count_odd_rows_and_skip_species_without_kept_rows(spark, data_root):
    obs, docs, _, names = inputs(spark, os.path.join(data_root, "sf0.001"))

    def rows(*values):
        # Rows made up for this test: category, id, scientific and Norwegian name, and collection time.
        made = spark.createDataFrame(values, "category string, validScientificNameId string, validScientificName string, "
                                     "preferredPopularName string, dateTimeCollected string")
        made = made.withColumn("dateTimeCollected", F.col("dateTimeCollected").cast("timestamp_ntz"))
        return made.select("*", *(F.lit(None).cast("string").alias(c) for c in obs.columns if c not in made.columns))

    good, old = ("LC", "1", "Aa aa", "aa", "2001-05-01"), ("LC", "1", "Aa aa", "aa", "1980-05-01")
    # Without a name and a mapping, but not kept.
    unnamed = ("LC", "2", "Bb bb", None, "1989-12-31 23:59:59"), ("LC", "2", "Bb bb", None, None)
    more = ("LC", None, None, "cc", "1990-01-01"), ("LC", "x", "Dd dd", "dd", "2002-01-01")
    audit = enrich.validate_inputs(rows(good, good, old, *unnamed, *more), docs, names)
    assert audit.asDict() == {"total": 7, "undated": 1, "kept": 4, "bad_categories": 0, "valid_ids": 2}
    assert enrich.validate_inputs(rows(good).limit(0), docs, names).asDict() == dict.fromkeys(audit.asDict(), 0)
    for wrong, message in [((good, ("LC", "2", "Bb bb", " ", "1990-01-01")), "mapping"), (more, "no valid species id"),
                           ((good, (None, *old[1:])), "<null>")]:
        with pytest.raises(ContractError, match=message):
            enrich.validate_inputs(rows(*wrong), docs, names)


def test_enrichment_job_stops_on_bad_category(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    obs, docs, crit, names = inputs(spark, folder)
    bad = obs.withColumn("category", F.when(F.col("export_row") == F.lit(obs.first()["export_row"]), "cr")
                         .otherwise(F.col("category")))
    out = os.path.join(scratch, "never")
    with pytest.raises(ContractError, match="cr"):
        run_enrichment(bad, docs, crit, names, output=out)
    assert not os.path.exists(out)


def test_enrichment_job_stops_on_blank_mapping(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    obs, docs, crit, names = inputs(spark, folder)
    missing = q.missing_names(spark, folder).where(F.col("Art").isNotNull()).first()
    if missing is None:
        pytest.skip("no species without a name in this data set")
    blanked = names.where(F.col("Art") != missing["Art"]).unionByName(
        spark.createDataFrame([(missing["Art"], " \t")], "Art string, Navn string"))
    with pytest.raises(ContractError):
        run_enrichment(obs, docs, crit, blanked, output=os.path.join(scratch, "never"))


def test_density_totals(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    clean = q.clean_table(spark, folder)
    n = clean.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).count()
    raster = density.density_raster(density.mercator_points(clean))
    assert raster.agg(F.sum("count")).first()[0] == n
    assert raster.agg(F.max("ix"), F.max("iy")).first() == (899, 699)
    hexes = density.hexbin(clean, "count")
    assert hexes.agg(F.sum("value")).first()[0] == n
    total = clean.agg(F.sum("Antall")).first()[0]
    assert density.hexbin(clean, "sum").agg(F.sum("value")).first()[0] == total
    eq = density.density_equalize(raster)
    assert eq.agg(F.max("intensity")).first()[0] == pytest.approx(1.0)


def test_spread_radius_rule(spark):
    # Two isolated pixels 30 apart: nothing within 2r for r <= 10, so the radius is max_px.
    sparse = spark.createDataFrame([(0, 0, 1), (30, 0, 2)], "ix int, iy int, count long")
    assert density.spread_radius(sparse, max_px=10, threshold=0.95) == 10
    # A solid block: every pixel has a neighbour at distance 1, so r = 1 passes and the radius is 0.
    block = spark.createDataFrame([(x, y, 1) for x in range(5) for y in range(5)], "ix int, iy int, count long")
    assert density.spread_radius(block, max_px=10, threshold=0.95) == 0
    spread = density.density_spread(sparse, max_px=2, threshold=0.95, width=40, height=10)
    assert spread.where((F.col("ix") == 1) & (F.col("iy") == 1)).first()["count"] == 1
