"""Updates of stored results by later deliveries, against full runs."""

from __future__ import annotations

import datetime
import os
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.operators import reports
from sightline.operators.quality import ContractError
from sightline.operators.taxonomy import refreshed_snapshot
from sightline.plans import queries as q
from sightline.plans import running_reports, update
from sightline.plans.enrich import CLEAN_COLUMNS, clean_schema, run_enrichment
from sightline.sources import tables


def test_update_equals_a_full_run_and_leaves_other_parts(spark, data_root, scratch):
    folder, path = os.path.join(data_root, "sf0.001"), f"{scratch}/parts"
    later = tables.observations(spark, folder)
    others = tables.taxon_payloads(spark, folder), tables.conservation_criteria(spark, folder), tables.name_fixes(spark, folder)
    keys = [r[0] for r in q.clean_table(spark, folder).select("export_row").orderBy("export_row").collect()]
    gone, recoded, new, renamed = keys[3], keys[40], keys[90], keys[91]
    earlier = later.where(F.col("export_row") != new).withColumn("category", F.when(F.col("export_row") == recoded, "DD").otherwise(F.col("category")))
    earlier = earlier.withColumn("locality", F.when(F.col("export_row") == renamed, None).otherwise(F.col("locality")))
    later = later.where(F.col("export_row") != gone).withColumn("locality", F.when(F.col("export_row") == renamed, "").otherwise(F.col("locality")))

    update.write_clean_parts(earlier, *others, path, block_rows=100)
    before = {tuple(r[c] for c in update.PART): r["run"] for r in update.current_parts(spark, path).collect()}
    changes = {r["export_row"]: r for r in update.update_clean_parts(later, *others, path, block_rows=100).collect()}
    after = {tuple(r[c] for c in update.PART): r["run"] for r in update.current_parts(spark, path).collect()}
    assert sum(before.get(part) != run for part, run in after.items()) <= 4 < len(after)

    full = run_enrichment(later, *others, output=f"{scratch}/full").table.select("export_row", *CLEAN_COLUMNS).collect()
    table = update.updated_table(spark, path).orderBy("position").collect()
    assert [r["position"] for r in table] == list(range(len(full)))
    assert [tuple(r)[1:] for r in table] == [tuple(r) for r in full]
    assert {k: r["change"] for k, r in changes.items()} == {gone: "removed", recoded: "changed", new: "added", renamed: "changed"}
    at = {r["export_row"]: (i, r["Kategori"], r["Verdi_M1941"]) for i, r in enumerate(full)} | {gone: (None, None, None)}
    assert {k: tuple(r)[2:] for k, r in changes.items()} == {k: at[k] for k in changes}

    assert update.update_clean_parts(later, *others, path, block_rows=100).count() == 0
    with pytest.raises(ContractError):
        update.update_clean_parts(later.withColumn("category", F.lit("?")), *others, path, block_rows=100)
    assert update.update_clean_parts(later.limit(0), *others, path, block_rows=100).where("change = 'removed'").count() == len(full)
    assert update.updated_table(spark, path).count() == 0
    assert update.update_clean_parts(later, *others, path, block_rows=100).where("change = 'added'").count() == len(full)


def test_update_enriches_a_delivery_once(spark, data_root, scratch, monkeypatch):
    folder, path, read, write = os.path.join(data_root, "sf0.001"), f"{scratch}/parts", [], update._write_parts
    monkeypatch.setattr(update, "_write_parts", lambda rows, *rest: read.append(rows.inputFiles()) or write(rows, *rest))
    later = tables.observations(spark, folder)
    others = tables.taxon_payloads(spark, folder), tables.conservation_criteria(spark, folder), tables.name_fixes(spark, folder)
    update.write_clean_parts(later.where("export_row % 2 = 0"), *others, path)
    update.update_clean_parts(later, *others, path)
    first, second = (any("observations" in file for file in files) for files in read)
    assert first and not second


def test_parts_are_written_from_one_pass_over_the_rows(spark, scratch):
    passed = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def category(row):
        passed.add(1)
        return ("CR", "LC", None)[row % 3]

    rows = spark.range(60).select(F.col("id").alias("export_row"), *(
        (category.asNondeterministic()("id") if c == "Kategori" else F.lit(None).cast(clean_schema()[c].dataType)).alias(c) for c in CLEAN_COLUMNS))
    written = update._write_parts(update._parted(rows, 30), f"{scratch}/parts", 0)
    assert passed.value == 60
    assert sorted((r["block"], r["n"]) for r in written.collect()) == [(0, 10)] * 3 + [(1, 10)] * 3
    assert update._write_parts(update._parted(rows, 30).limit(0), f"{scratch}/none", 0).collect() == []
    assert update.updated_table(spark, f"{scratch}/none").count() == 0


def test_hashes_are_shuffled_as_bytes_and_stored_as_text(spark, scratch):
    rows = spark.range(4).select(F.col("id").alias("export_row"), *(
        (F.when(F.col("id") > 1, F.lit("")) if c == "Navn" else F.lit(None)).cast(clean_schema()[c].dataType).alias(c) for c in CLEAN_COLUMNS))
    parted = update._parted(rows, 2)
    assert dict(parted.dtypes)["row_hash"] == "binary"
    update._write_parts(parted, f"{scratch}/parts", 0)
    text = F.sha2(F.to_json(F.struct(*CLEAN_COLUMNS), {"ignoreNullFields": "false"}), 256)
    stored = spark.read.parquet(f"{scratch}/parts/rows").select("export_row", "row_hash").collect()
    assert sorted(map(tuple, stored)) == sorted(map(tuple, rows.select("export_row", text).collect()))
    assert len({r["row_hash"] for r in stored}) == 2


def test_monthly_counts_do_not_grow_with_the_years(spark):
    dates = [datetime.date(year, month, 1) for year in range(1990, 2020) for month in (1, 6)] + [None]
    rows = spark.createDataFrame([(i, name, date, i % 3 or None) for i, date in enumerate(dates) for name in ("ask", None)],
                                 "export_row long, Navn string, Observert_dato date, Antall long")
    clean = rows.select("*", *(F.lit(None).cast("string").alias(c) for c in CLEAN_COLUMNS if c not in rows.columns))
    months = reports.species_months(clean)
    assert months.count() == 6
    parts = [reports.species_months(clean.where(F.col("export_row") % 2 == i)) for i in (0, 1)]
    for counts in (months, reports.merged_months(parts[0].unionByName(parts[1]))):
        found = reports.statistics_of_months(counts).select("Navn", "Observasjoner", "Individer", "Gj_snitt_individer", "Ar_periode").collect()
        assert sorted(map(tuple, found), key=str) == [("ask", 61, 60, 1.5, "1990-2019"), (None, 61, 60, 1.5, "1990-2019")]


def test_reports_go_on_from_a_state_that_counts_every_year(spark, data_root, scratch):
    clean = q.clean_table(spark, os.path.join(data_root, "sf0.001"))
    first, second = (clean.where(F.col("export_row") % 2 == i) for i in (0, 1))
    years = [reports.species_months(first.where(F.year("Observert_dato") == y)).withColumn("_y", F.lit(y)).drop("_y0", "_y1")
             for y in sorted(r[0] for r in first.select(F.year("Observert_dato")).distinct().collect())]
    running_reports.add_delivery(first, f"{scratch}/new")
    reduce(DataFrame.unionByName, years).write.parquet(f"{scratch}/old/months")
    running_reports.daily_totals(spark, f"{scratch}/new").write.parquet(f"{scratch}/old/days")
    running_reports.add_delivery(second, f"{scratch}/next", f"{scratch}/old")
    for state, rows in (("old", first), ("next", clean)):
        found, want = running_reports.species_statistics(spark, f"{scratch}/{state}"), reports.species_statistics(rows)
        assert sorted(map(repr, found.collect())) == sorted(map(repr, want.collect()))


def test_refresh_takes_the_last_usable_answer(spark):
    def at(hour):
        return datetime.datetime(2026, 1, 1, hour)

    # Documents and answers made up for this test.
    stored = spark.createDataFrame([(1, at(9), 200, '{"a": 1}'), (2, at(9), 200, '{"a": 2}'), (3, at(9), 404, None)],
                                   "scientificNameId long, fetched_at timestamp_ntz, http_status int, body string")
    answers = spark.createDataFrame(
        [(10, "species", 1, at(3), 200, '{"b":  1}'), (11, "parent", 1, at(4), 200, '{"b": 2}'), (12, "species", 1, at(4), 200, '{"b": 0}'),
         (13, "species", 1, at(5), 500, '{"b": 3}'), (14, "species", 2, at(10), 200, "{}"), (15, "species", 2, at(11), None, None),
         (16, "species", 4, at(1), 200, ' {"c": 1} '), (17, "species", 5, at(1), 404, '{"c": 1}')],
        "request_id long, role string, scientificNameId long, requested_at timestamp_ntz, http_status int, body string")
    got = refreshed_snapshot(stored, answers)
    want = {(1, at(4), 200, '{"b": 0}'), (2, at(9), 200, '{"a": 2}'), (3, at(9), 404, None), (4, at(1), 200, ' {"c": 1} ')}
    assert {tuple(r) for r in got.collect()} == want == {tuple(r) for r in refreshed_snapshot(got, answers).collect()}
