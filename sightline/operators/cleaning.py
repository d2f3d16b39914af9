"""Name repair, the 29-column clean projection and the priority order of the clean table.

The clean table is the input of every report. Its column names and order are a
data contract; ``export_row`` travels with it as the row key that fixes the
export order (a 30th column).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.functions import vocab
from sightline.functions.columns import (
    decimal_comma, individual_count, is_blank, ordinal_rank, species_id, trim_unicode,
)
from sightline.session import bounded_broadcast

# The clean table, in its fixed column order.
CLEAN_COLUMNS = [
    "Verdi_M1941", "Kategori", "Art_av_nasjonal_forvaltningsinteresse", "Navn", "Art", "Antall", "Atferd",
    "Observert_dato", "Usikkerhet_meter", "Familie", "Orden", "Artsgruppe", "Observator", "Lokalitet",
    "Kommune", "Fylke", "Taksonomisk_niva", *vocab.CRITERIA_TABLE_ORDER, "latitude", "longitude", "geometry",
    "Artens_ID",
]


def mapping_names(name_fixes: DataFrame) -> DataFrame:
    """The supplied mapping as distinct ``(Art, Navn)`` with names trimmed of Unicode white space."""
    return name_fixes.select("Art", trim_unicode(F.col("Navn")).alias("Navn")).distinct()


def backfill_names(observations: DataFrame, name_fixes: DataFrame, name_col: str = "preferredPopularName",
                   species_col: str = "validScientificName", out_col: str = "Navn") -> DataFrame:
    """Fill blank Norwegian names from the supplied mapping; good names stay as they are.

    A blank name becomes the trimmed mapped name of its scientific name, or null when
    the species is unmapped. A mapping without rows leaves blanks untouched. The
    mapping is bounded by the species list, so it is counted and broadcast; one name
    per species is kept so the row count never changes (conflicting names are
    reported by the name-mapping check and stop the enrichment job).
    """
    one_per_art = (
        mapping_names(name_fixes).where(F.col("Art").isNotNull())
        .groupBy("Art").agg(F.min("Navn").alias("_mapped"))
    )
    has_mapping = name_fixes.select(F.lit(1)).limit(1).exists()
    joined = observations.join(
        bounded_broadcast(one_per_art.withColumnRenamed("Art", "_art"), bound=name_fixes),
        F.col(species_col) == F.col("_art"), "left",
    )
    orig = F.col(name_col)
    filled = F.when(is_blank(orig) & has_mapping, F.col("_mapped")).otherwise(orig)
    return joined.withColumn(out_col, filled).drop("_art", "_mapped")


def value_rank(c: Column) -> Column:
    """Priority of a value class: Svært stor verdi first, unknown values after Ingen."""
    return ordinal_rank(c, vocab.VALUE_CLASSES)


def category_rank(c: Column) -> Column:
    """Priority of a red-list category in canonical order; unknown codes last."""
    return ordinal_rank(c, vocab.CATEGORIES)


def priority_key(value_col: str = "Verdi_M1941", category_col: str = "Kategori",
                 key_col: str = "export_row") -> list[Column]:
    """The priority order of the clean table: value class, category, then export order."""
    return [value_rank(F.col(value_col)), category_rank(F.col(category_col)), F.col(key_col)]


def clean_projection(enriched: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Select, rename and cast an enriched export to the clean table plus ``export_row``.

    Columns named in ``carry`` are kept after the clean columns.
    """
    return enriched.select(
        F.col("export_row").cast("long").alias("export_row"),
        F.col("Verdi_M1941"),
        F.col("category").alias("Kategori"),
        F.col("Art_av_nasjonal_forvaltningsinteresse"),
        F.col("Navn"),
        F.col("validScientificName").alias("Art"),
        individual_count(F.col("individualCount").cast("string")).alias("Antall"),
        F.col("behavior").alias("Atferd"),
        F.to_date(F.col("dateTimeCollected")).alias("Observert_dato"),
        F.col("coordinateUncertaintyInMeters").cast("long").alias("Usikkerhet_meter"),
        F.col("FamilieNavn").alias("Familie"),
        F.col("OrdenNavn").alias("Orden"),
        F.col("taxonGroupName").alias("Artsgruppe"),
        F.col("collector").alias("Observator"),
        F.col("locality").alias("Lokalitet"),
        F.col("municipality").alias("Kommune"),
        F.col("county").alias("Fylke"),
        F.col("scientificNameRank").alias("Taksonomisk_niva"),
        *[F.col(c) for c in vocab.CRITERIA_TABLE_ORDER],
        decimal_comma(F.col("latitude"), "latitude").alias("latitude"),
        decimal_comma(F.col("longitude"), "longitude").alias("longitude"),
        F.col("geometry").cast("string").alias("geometry"),
        species_id(F.col("validScientificNameId")).alias("Artens_ID"),
        *[F.col(c) for c in carry],
    )


def missing_names(kept_with_taxonomy: DataFrame) -> DataFrame:
    """Distinct ``(Art, Familie, Orden)`` of rows whose Norwegian name is blank; ``Navn`` is null.

    Input is the kept export after the taxonomy join (columns of the raw export plus
    ``FamilieNavn`` and ``OrdenNavn``).
    """
    return (
        kept_with_taxonomy.where(is_blank(F.col("preferredPopularName")))
        .select(F.col("validScientificName").alias("Art"),
                F.col("FamilieNavn").alias("Familie"), F.col("OrdenNavn").alias("Orden"))
        .distinct()
        .select("Art", F.lit(None).cast("string").alias("Navn"), "Familie", "Orden")
    )


def missing_names_order() -> list[Column]:
    """Scientific name ascending with nulls first, then family, then order."""
    return [F.col("Art").asc_nulls_first(), F.col("Familie").asc_nulls_first(), F.col("Orden").asc_nulls_first()]
