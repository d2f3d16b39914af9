"""Bringing a written clean table up to date with a later delivery of the export.

The table is stored in parts: one per value class, category and block of export rows, each a
single file in export order, so the parts in turn give the priority order. A list beside
them says which run wrote the current version of each part. An update compares one hash per
row, writes the parts that hold a change, and then a new list. All other parts stay as
they are. Nothing is deleted, so a run that is lost halfway leaves the table as it was, and
readers of the earlier version can finish.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.operators.cleaning import CLEAN_COLUMNS, category_rank, value_rank
from sightline.plans.enrich import DEFAULT_FILTER_YEAR, clean_schema, enriched, validate_inputs
from sightline.session import bounded_broadcast, checkpointed, staging_path

# Export rows that share a part if their value class and category agree; one task writes a part.
BLOCK_ROWS = 1_000_000
PART = ["value_rank", "category_rank", "block"]


def _row_hash() -> Column:
    """A hash of all clean columns that tells nulls from empty texts, as bytes."""
    return F.unhex(F.sha2(F.to_json(F.struct(*CLEAN_COLUMNS), {"ignoreNullFields": "false"}), 256))


def _parted(clean: DataFrame, block_rows: int) -> DataFrame:
    return clean.select("export_row", *CLEAN_COLUMNS, _row_hash().alias("row_hash"), value_rank(F.col("Verdi_M1941")).alias("value_rank"),
                        category_rank(F.col("Kategori")).alias("category_rank"), F.floor(F.col("export_row") / block_rows).alias("block"))


def current_parts(spark: SparkSession, path: str) -> DataFrame:
    """The parts that make up the table now: their key, the run that wrote each, and its number of rows."""
    lists = spark.read.parquet(f"{path}/parts")
    return lists.where(F.col("version") == lists.agg(F.max("version")).first()[0])


def _stored_rows(spark: SparkSession, path: str, parts: DataFrame) -> DataFrame:
    """The rows of ``parts``, with ``row_index`` for their place in the part."""
    stored = clean_schema().add("row_hash", "string").add("value_rank", "integer").add("category_rank", "integer").add("block", "long").add("run", "string")
    rows = spark.read.schema(stored).parquet(f"{path}/rows").select("*", F.col("_metadata.row_index").alias("row_index"))
    return rows.join(bounded_broadcast(parts.select("run", *PART)), ["run", *PART], "left_semi")


def _positioned(spark: SparkSession, path: str, parts: DataFrame) -> DataFrame:
    """The rows of ``parts`` with their zero-based ``position`` in the whole table."""
    # One row per part, whatever the number of rows.
    before = Window.orderBy(*PART).rowsBetween(Window.unboundedPreceding, -1)
    starts = current_parts(spark, path).select("run", *PART, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    return _stored_rows(spark, path, parts).join(bounded_broadcast(starts), ["run", *PART]).withColumn("position", F.col("start") + F.col("row_index"))


def updated_table(spark: SparkSession, path: str) -> DataFrame:
    """The clean table as it is now, with each row's ``position`` in priority order."""
    return _positioned(spark, path, current_parts(spark, path)).select("position", "export_row", *CLEAN_COLUMNS)


def _write_parts(rows: DataFrame, path: str, version: int, touched: DataFrame | None = None, kept: DataFrame | None = None) -> DataFrame:
    """Write ``rows`` as parts of a new run and list them beside the ``kept`` ones; returns the new parts.

    Of the ``touched`` parts, those without rows now are listed with none.
    """
    spark, run = rows.sparkSession, uuid.uuid4().hex
    folder = f"{path}/rows/run={run}"
    # Stored parts hold hashes as text; as bytes, they take half the room in shuffles.
    dealt = rows.repartition(*PART).withColumn("row_hash", F.lower(F.hex("row_hash")))
    dealt.sortWithinPartitions(*PART, "export_row").write.option("maxRecordsPerFile", 0).partitionBy(*PART).parquet(folder)
    # With their types given, the parts are counted the same way when no row was written.
    counts = spark.read.schema("value_rank int, category_rank int, block long").parquet(folder).groupBy(*PART).agg(F.count(F.lit(1)).alias("n"))
    if touched is not None:
        counts = touched.join(counts, PART, "left").fillna(0, "n")
    new = checkpointed(counts.select(F.lit(run).alias("run"), *PART, "n"))
    listed = new if kept is None else new.unionByName(kept.select(*new.columns))
    listed.withColumn("version", F.lit(version)).coalesce(1).write.mode("append").parquet(f"{path}/parts")
    return new


def write_clean_parts(observations: DataFrame, payloads: DataFrame, criteria: DataFrame, name_fixes: DataFrame, path: str,
                      filter_year: int = DEFAULT_FILTER_YEAR, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Enrich a first delivery and write it to the new folder ``path`` in parts; returns the table."""
    validate_inputs(observations, payloads, name_fixes, filter_year)
    clean = enriched(observations, payloads, criteria, name_fixes, filter_year)
    _write_parts(_parted(clean, block_rows), path, 0)
    return updated_table(observations.sparkSession, path)


def update_clean_parts(observations: DataFrame, payloads: DataFrame, criteria: DataFrame, name_fixes: DataFrame, path: str,
                       filter_year: int = DEFAULT_FILTER_YEAR, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Bring the table in ``path`` to what a later, complete delivery gives, and list the rows that changed.

    ``block_rows`` must be that of the first write. Returns ``export_row``, ``change`` (added, removed or
    changed), and the row's new ``position``, ``Kategori`` and ``Verdi_M1941``, null for removed rows.
    Raises ``ContractError``, leaving the table as it was, when the delivery fails a check.
    """
    spark = observations.sparkSession
    validate_inputs(observations, payloads, name_fixes, filter_year)
    # Enriched once and stored, since the comparison and the new parts both read it.
    later, plan = staging_path(spark, "later-delivery"), _parted(enriched(observations, payloads, criteria, name_fixes, filter_year), block_rows)
    plan.write.parquet(later)
    clean = spark.read.schema(plan.schema).parquet(later)
    before = checkpointed(current_parts(spark, path))

    def keyed(rows: DataFrame) -> DataFrame:
        return rows.select("export_row", F.struct("row_hash", F.struct(*PART).alias("part")).alias("row"))

    stored = _stored_rows(spark, path, before).withColumn("row_hash", F.unhex("row_hash"))
    old, new = (keyed(rows).withColumnRenamed("row", side) for rows, side in ((stored, "old"), (clean, "new")))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    changes = checkpointed(old.join(new, "export_row", "full_outer").where(~F.col("old.row_hash").eqNullSafe(F.col("new.row_hash")))
                           .select("export_row", change.alias("change"), F.array_compact(F.array("old.part", "new.part")).alias("parts")))
    touched = checkpointed(changes.select(F.inline("parts")).distinct())
    if touched.isEmpty():
        written = before.limit(0)
    else:
        version = before.agg(F.max("version")).first()[0]
        written = _write_parts(clean.join(bounded_broadcast(touched), PART, "left_semi"), path, 0 if version is None else version + 1,
                               touched, before.where("n > 0").join(touched, PART, "left_anti"))
    placed = _positioned(spark, path, written).select("export_row", "position", "Kategori", "Verdi_M1941")
    return changes.drop("parts").join(placed, "export_row", "left")
