"""Data-quality checks. Each returns a ``DataFrame`` of violations or counts; the
enrichment job turns a non-empty violation table into an error.

All checks are distributed aggregations; only their (small) results are brought
to the Spark driver, and only by the job that raises.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sightline.functions import vocab
from sightline.functions.columns import is_blank, species_id
from sightline.operators.cleaning import mapping_names


class ContractError(ValueError):
    """Raised when a check reports violations."""


def year_start(filter_year: int) -> F.Column:
    """00:00 on 1 January of ``filter_year`` as a timestamp without time zone."""
    return F.lit(f"{int(filter_year):04d}-01-01 00:00:00").cast("timestamp_ntz")


def kept_rows(observations: DataFrame, filter_year: int = 1990, date_col: str = "dateTimeCollected") -> DataFrame:
    """Rows with a collection time at or after 1 January of ``filter_year`` (null dates drop out).

    A plain comparison on the raw column, so Parquet scans receive it as a pushed filter.
    """
    return observations.where(F.col(date_col) >= year_start(filter_year))


def input_contract(observations: DataFrame) -> DataFrame:
    """Missing required columns, else the distinct null or unknown categories over all rows.

    Columns: ``kind`` (missing_column or bad_category) and ``value``.
    """
    spark = observations.sparkSession
    schema = T.StructType([T.StructField("kind", T.StringType()), T.StructField("value", T.StringType())])
    missing = sorted(set(vocab.REQUIRED_EXPORT_COLUMNS) - set(observations.columns))
    if missing:
        return spark.createDataFrame([("missing_column", c) for c in missing], schema)
    category = F.col("category")
    return (
        observations.where(category.isNull() | ~category.isin(*vocab.CATEGORIES))
        .select(F.lit("bad_category").alias("kind"), F.coalesce(category, F.lit("<null>")).alias("value"))
        .distinct()
    )


def invalid_ids(observations: DataFrame, id_col: str = "validScientificNameId") -> DataFrame:
    """Distinct id values that are not plain integers fitting a long, with their row counts."""
    return (
        observations.where(species_id(F.col(id_col)).isNull())
        .groupBy(F.col(id_col).cast("string").alias("id_text")).agg(F.count(F.lit(1)).alias("rows"))
    )


def taxonomy_conflicts(kept_with_taxonomy: DataFrame) -> DataFrame:
    """Scientific names with two or more distinct (family, order) name pairs; nulls count as values."""
    return (
        kept_with_taxonomy.select(F.col("validScientificName").alias("Art"),
                                  F.col("FamilieNavn").alias("Familie"), F.col("OrdenNavn").alias("Orden"))
        .distinct()
        .groupBy("Art").agg(F.count(F.lit(1)).alias("pairs"))
        .where(F.col("pairs") > 1)
    )


def criteria_contract(criteria: DataFrame) -> DataFrame:
    """Counts of rows breaking the criteria table's promises, one row per rule (0 when clean)."""
    flags = [src for _, _, src in vocab.CRITERIA]
    bad_flag = F.lit(False)
    for c in flags:
        bad_flag = bad_flag | F.coalesce(F.col(c) != 1, F.lit(False))
    def repeated(column: str) -> DataFrame:
        """Rows whose non-null value of ``column`` occurs more than once."""
        counts = criteria.where(F.col(column).isNotNull()).groupBy(column).count().where("count > 1")
        return counts.agg(F.coalesce(F.sum("count"), F.lit(0)))

    counts = criteria.agg(F.count_if(F.col("forvaltningsverdi").isNull()).alias("null_value"), F.count_if(bad_flag).alias("bad_flag")).select(
        repeated("vitenskapelig_navn_id").scalar().alias("duplicate_id"), repeated("vitenskapelig_navn").scalar().alias("duplicate_name"), "null_value", "bad_flag")
    rules = ["duplicate_id", "duplicate_name", "null_value", "bad_flag"]
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.col(r).cast("long").alias("violations")) for r in rules
    ])).alias("r")).select("r.rule", "r.violations")


def date_filter_audit(observations: DataFrame, filter_year: int = 1990,
                      date_col: str = "dateTimeCollected") -> DataFrame:
    """Total rows, undated rows and rows the year filter keeps, in one pass."""
    d = F.col(date_col)
    return observations.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(d.isNull()).cast("long").alias("undated"),
        F.count_if(d >= year_start(filter_year)).cast("long").alias("kept"),
    )


def unvalued_species(valued: DataFrame) -> DataFrame:
    """Distinct (species id, scientific name) pairs, nulls as values, whose value class is null.

    ``valued`` is the kept export after the red-list value and criteria join.
    """
    ids = species_id(F.col("validScientificNameId"))
    return valued.where(F.col("Verdi_M1941").isNull()).agg(
        F.count_distinct(F.struct(ids.alias("Artens_ID"), F.col("validScientificName").alias("Art")))
        .alias("unvalued"))


def name_mapping_check(missing: DataFrame, name_fixes: DataFrame) -> DataFrame:
    """Problems of the supplied names for the species that lack one.

    ``blank``: a mapping row for a missing species whose trimmed name is empty or null;
    ``absent``: a missing species with no mapping row; ``conflict``: an Art with two or
    more different trimmed names. Mapping rows for species that are not missing are ignored.
    """
    # A null Art matches no mapping row, so it is always absent.
    wanted = missing.select("Art").distinct()
    names = mapping_names(name_fixes).join(wanted, "Art", "left_semi")
    blank = names.where(is_blank(F.col("Navn"))).select(F.lit("blank").alias("problem"), "Art")
    absent = wanted.join(name_fixes.select("Art"), "Art", "left_anti").select(
        F.lit("absent").alias("problem"), "Art")
    conflict = (
        names.groupBy("Art").agg(F.count_distinct(F.coalesce(F.col("Navn"), F.lit("\u0000"))).alias("n"))
        .where(F.col("n") > 1).select(F.lit("conflict").alias("problem"), "Art")
    )
    return blank.unionByName(absent).unionByName(conflict).distinct()


def page_completeness(features: DataFrame, pages: DataFrame) -> DataFrame:
    """Whether the stored pages hold every feature the service reported.

    ``features`` has one row per feature entry over all pages (repeats kept) with ``OBJECTID``.
    """
    reported = pages.select(F.max("feature_total")).scalar()
    per_id = features.groupBy("OBJECTID").agg(F.count(F.lit(1)).alias("n"))
    return per_id.agg(
        F.count(F.lit(1)).alias("distinct_features"),
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("repeated_features"),
    ).select(
        reported.cast("long").alias("reported"), "distinct_features", "repeated_features",
        F.coalesce(F.col("distinct_features") == reported, F.lit(False)).alias("complete"),
    )


def raise_if_rows(check: DataFrame, message: str, examples: int = 10) -> None:
    """Raise :class:`ContractError` when ``check`` has rows, naming up to ``examples`` of them."""
    rows = check.limit(examples + 1).collect()
    if rows:
        shown = "; ".join(", ".join("" if v is None else str(v) for v in r) for r in rows[:examples])
        more = " (and more)" if len(rows) > examples else ""
        raise ContractError(f"{message}: {shown}{more}")
