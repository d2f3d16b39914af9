"""The enrichment plan and job: raw export to the 29-column clean table.

Plan (one lazy DataFrame): year filter on the raw timestamp (pushed into the
scan), taxonomy by a size-checked broadcast join, red-list value and the
id-then-name criteria join (two broadcast equi-joins), the criteria summary, the
name backfill (broadcast join) and the clean projection. The fact table is never
shuffled by these steps; only the final priority-ordered write shuffles it.

Job: the checks run first (input contract before any lookup, then the taxonomy
conflicts and the name mapping), and nothing is written when one fails.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, Row, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sightline.functions import vocab
from sightline.functions.columns import species_id
from sightline.operators import quality
from sightline.operators.cleaning import (
    CLEAN_COLUMNS, backfill_names, clean_projection, missing_names, priority_key,
)
from sightline.operators.conservation import criteria_join, criteria_summary
from sightline.operators.taxonomy import enrich_taxonomy
from sightline.session import checkpointed

DEFAULT_FILTER_YEAR = 1990


def clean_schema() -> T.StructType:
    """Types of the clean table (plus the ``export_row`` key), in column order."""
    types = {
        "export_row": T.LongType(), "Antall": T.LongType(), "Observert_dato": T.DateType(),
        "Usikkerhet_meter": T.LongType(), "latitude": T.DoubleType(), "longitude": T.DoubleType(),
        "Artens_ID": T.LongType(),
    }
    return T.StructType([T.StructField(c, types.get(c, T.StringType())) for c in ["export_row", *CLEAN_COLUMNS]])


def with_taxonomy(observations: DataFrame, payloads: DataFrame, filter_year: int = DEFAULT_FILTER_YEAR) -> DataFrame:
    """Kept rows with the taxonomy attached (raw export columns plus ranks and family and order names)."""
    return enrich_taxonomy(quality.kept_rows(observations, filter_year), payloads)


def enriched(observations: DataFrame, payloads: DataFrame, criteria: DataFrame, name_fixes: DataFrame,
             filter_year: int = DEFAULT_FILTER_YEAR, keep_national: bool = False) -> DataFrame:
    """The clean table as one lazy plan: ``export_row`` plus the 29 clean columns.

    With ``keep_national`` the national value of the criteria join (null when neither
    id nor name matched) is kept as ``verdi_m1941_nasjonal``.
    """
    valued = criteria_join(with_taxonomy(observations, payloads, filter_year), criteria)
    summarised = valued.withColumn("Art_av_nasjonal_forvaltningsinteresse", criteria_summary())
    named = backfill_names(summarised, name_fixes)
    return clean_projection(named, ["verdi_m1941_nasjonal"] if keep_national else [])


@dataclass
class EnrichmentResult:
    """What an enrichment run produced: the written table and its audit figures."""

    path: str
    table: DataFrame
    audit: Row
    summary: Row


def validate_inputs(observations: DataFrame, payloads: DataFrame, name_fixes: DataFrame,
                    filter_year: int = DEFAULT_FILTER_YEAR) -> Row:
    """Run the enrichment's checks; return the date-filter audit or raise ``ContractError``.

    The input contract is checked before any lookup; when dated rows remain, at least one
    must carry a valid species id, no scientific name may have two (family, order) pairs,
    and the supplied name mapping must cover every species without a name.
    """
    if set(vocab.REQUIRED_EXPORT_COLUMNS) - set(observations.columns):
        quality.raise_if_rows(quality.input_contract(observations), "input contract violated")
    kept = F.col("dateTimeCollected") >= quality.year_start(filter_year)
    known = F.coalesce(F.col("category").isin(*vocab.CATEGORIES), F.lit(False))
    # The export is read once: its rows are counted per species name and id, and the checks go on from there.
    counted = checkpointed(observations.groupBy("validScientificNameId", "validScientificName", "preferredPopularName").agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col("dateTimeCollected").isNull()).alias("undated"),
        F.count_if(kept).alias("kept"), F.count_if(~known).alias("bad_categories"),
        F.max(F.when(kept, F.col("dateTimeCollected"))).alias("dateTimeCollected")))
    valid = F.when(species_id(F.col("validScientificNameId")).isNotNull(), F.col("kept")).alias("valid_ids")
    figures = ["total", "undated", "kept", "bad_categories"]
    audit = counted.select(*figures, valid).agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in [*figures, "valid_ids"])).first()
    if audit["bad_categories"]:
        quality.raise_if_rows(quality.input_contract(observations), "input contract violated")
    if audit["kept"] == 0:
        return audit
    if audit["valid_ids"] == 0:
        raise quality.ContractError("no valid species id among the dated rows")
    # The names of all species with their taxonomy, which both checks below read.
    species = checkpointed(with_taxonomy(counted, payloads, filter_year).select(
        "validScientificName", "FamilieNavn", "OrdenNavn", "preferredPopularName").distinct())
    quality.raise_if_rows(quality.taxonomy_conflicts(species), "scientific names with several (family, order) pairs")
    quality.raise_if_rows(quality.name_mapping_check(missing_names(species), name_fixes),
                          "name mapping is not usable")
    return audit


def run_enrichment(observations: DataFrame, payloads: DataFrame, criteria: DataFrame, name_fixes: DataFrame,
                   output: str, filter_year: int = DEFAULT_FILTER_YEAR) -> EnrichmentResult:
    """Validate, enrich and write the clean table as Parquet in priority order.

    Raises :class:`~sightline.operators.quality.ContractError` (writing nothing) when the
    input contract, the taxonomy consistency or the name mapping fails, or when dated
    rows remain but none has a valid species id. An empty result still writes the typed
    clean table.
    """
    spark = observations.sparkSession
    audit = validate_inputs(observations, payloads, name_fixes, filter_year)
    if audit["kept"] == 0:
        spark.createDataFrame([], clean_schema()).write.mode("errorifexists").parquet(output)
        table = spark.read.parquet(output)
        summary = Row(rows=0, columns=29, species=0, no_criteria_match=0)
        return EnrichmentResult(output, table, audit, summary)
    plan = enriched(observations, payloads, criteria, name_fixes, filter_year, keep_national=True)
    # Metrics are gathered while the rows are written, above the sort, so they see each row once.
    metrics = Observation("run_summary")
    (
        plan.orderBy(*priority_key())
        .observe(metrics, F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("verdi_m1941_nasjonal").isNull()).alias("no_criteria_match"))
        .select("export_row", *CLEAN_COLUMNS)
        .write.mode("errorifexists").parquet(output)
    )
    table = spark.read.parquet(output)
    species = table.agg(F.count_distinct(F.struct("Art"))).first()[0]
    got = metrics.get
    summary = Row(rows=got["rows"], columns=29, species=species, no_criteria_match=got["no_criteria_match"])
    return EnrichmentResult(output, table, audit, summary)


def stored_positions(table: DataFrame) -> DataFrame:
    """Each row of a written table with its zero-based ``position``: files by name, rows as stored."""
    rows = table.select(F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_index"), "*")
    files = rows.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    starts = files.select("_file", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    return rows.join(F.broadcast(starts), "_file").select((F.col("_start") + F.col("_index")).alias("position"), *table.columns)
