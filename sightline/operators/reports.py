"""Statistics reports over the clean table.

Every report is a grouped aggregation with map-side partial aggregation, so a
species that holds a large share of all rows is combined on each executor before
the shuffle. Results have one row per species, category, day or tree node, and
only those small results are ever ordered with a window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightline.functions import vocab
from sightline.functions.columns import (
    category_label, col, flag_list_label, month_list_label, ordinal_rank, yes, year_span_label,
)
from sightline.operators.cleaning import priority_key
from sightline.session import with_positions

# Value classes that count as conservation value.
VALUED_CLASSES = ["Svært stor verdi", "Stor verdi", "Middels verdi", "Noe verdi"]


# Management flags of the species report with the words that stand for them.
REPORT_FLAGS = [("Ansvarsarter", "Ansvarsart"), ("Andre_spesielt_hensynskrevende_arter", "Hensynskrevende"),
                ("Prioriterte_arter", "Prioritert")]


# Columns that a species takes from its first row in priority order.
FIRST_ROW = ["Kategori", "Familie", "Orden", *(c for c, _ in REPORT_FLAGS)]


def species_months(clean: DataFrame, species_col: str = "Navn") -> DataFrame:
    """Observations counted per species, calendar month and attribute set, with sums and the first and last year.

    However many years a table spans, a species has at most twelve rows per attribute set.
    Counts of several parts of a table can be added up, see :func:`merged_months`.
    """
    year = F.year("Observert_dato")
    return clean.groupBy(species_col, *FIRST_ROW, "Verdi_M1941", F.month("Observert_dato").alias("_m")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("Antall").alias("_sum"), F.count("Antall").alias("_counted"),
        F.min("export_row").alias("_row"), F.min(year).alias("_y0"), F.max(year).alias("_y1"),
        F.count_if(F.col("Atferd") == "reproductive").alias("_r"),
        F.count_if(F.col("Atferd") == "possiblereproductive").alias("_p"),
    )


def merged_months(months: DataFrame, species_col: str = "Navn") -> DataFrame:
    """Stacked results of :func:`species_months`, added up to the counts of all their rows; further columns are summed."""
    keys, spans = [species_col, *FIRST_ROW, "Verdi_M1941", "_m"], {"_row": F.min, "_y0": F.min, "_y1": F.max}
    return months.groupBy(*keys).agg(*(spans.get(c, F.sum)(c).alias(c) for c in months.columns if c not in keys))


def species_statistics(clean: DataFrame, species_col: str = "Navn") -> DataFrame:
    """One statistics row per species name (all null names form one group)."""
    return statistics_of_months(species_months(clean, species_col), species_col)


def statistics_of_months(months: DataFrame, species_col: str = "Navn") -> DataFrame:
    """The statistics of each species from its monthly counts.

    Kategori, Familie, Orden and the flags come from the group's first row in priority order.
    """
    agg = months.groupBy(species_col).agg(
        F.sum("_n").alias("Observasjoner"),
        F.coalesce(F.sum("_sum"), F.lit(0)).cast("long").alias("Individer"),
        (F.sum("_sum") / F.nullif(F.sum("_counted"), F.lit(0))).alias("Gj_snitt_individer"),
        F.min_by(F.struct(*FIRST_ROW), F.struct(*priority_key(key_col="_row"))).alias("_first"),
        F.min("_y0").alias("_y0"), F.max("_y1").alias("_y1"), F.collect_set("_m").alias("_months"),
        F.sum("_r").alias("Reproduksjon"), F.sum("_p").alias("Mulig_reproduksjon"),
    ).select("*", "_first.*")
    return agg.select(
        "Kategori", flag_list_label(REPORT_FLAGS).alias("Ovrige_kategorier"), F.col(species_col).alias("Navn"),
        "Observasjoner", "Individer", "Gj_snitt_individer",
        year_span_label(F.col("_y0"), F.col("_y1")).alias("Ar_periode"),
        month_list_label(F.col("_months")).alias("Maneder"),
        "Familie", "Orden", "Reproduksjon", "Mulig_reproduksjon",
    )


def species_report_order() -> list:
    """CR, EN, VU, NT and LC first, other categories tied; then observations descending; then name."""
    return [
        ordinal_rank(F.col("Kategori"), vocab.SPECIES_REPORT_ORDER, len(vocab.SPECIES_REPORT_ORDER)),
        F.col("Observasjoner").desc(),
        F.col("Navn").asc_nulls_first(),
    ]


def species_report(clean: DataFrame) -> DataFrame:
    """The species statistics with a zero-based ``position``: threat, then observations, then name."""
    stats = with_positions(species_statistics(clean), species_report_order())
    return stats.select("position", *[c for c in stats.columns if c != "position"])


def category_distribution(clean: DataFrame) -> DataFrame:
    """Distinct species per chart category with a label and each category's share.

    The grouped result has at most eight rows, so its window needs no partitioning.
    """
    codes = [c for c, _ in vocab.CATEGORY_CHART]
    counts = (
        clean.select("Navn", "Kategori").distinct()
        .where(F.col("Kategori").isin(*codes))
        .groupBy("Kategori").agg(F.count(F.lit(1)).alias("count"))
    )
    whole = Window.partitionBy()
    return counts.select(
        (F.row_number().over(Window.orderBy(ordinal_rank(F.col("Kategori"), codes))) - 1)
        .cast("long").alias("position"),
        "Kategori", "count",
        category_label(F.col("Kategori"), F.col("count")).alias("label"),
        (F.col("count") / F.sum("count").over(whole)).alias("share"),
    )


def dataset_overview(clean: DataFrame) -> DataFrame:
    """One row of totals and species counts by red-list status and management flags.

    One shuffle: rows are first combined per distinct status tuple (bounded by the
    species count), then the tuples are counted.
    """
    tuple_cols = ["Navn", "Kategori", "Ansvarsarter", "Andre_spesielt_hensynskrevende_arter",
                  "Prioriterte_arter", "Spesielle_okologiske_former"]
    tuples = clean.groupBy(*tuple_cols).agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("Antall").alias("_ind"))
    k = F.col("Kategori")

    def n(cond):
        return F.count_if(cond).cast("long")

    return tuples.agg(
        F.count_distinct(F.struct("Navn")).alias("species"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum("_ind"), F.lit(0)).cast("long").alias("individuals"),
        *[n(k == code).alias(f"n_{code}") for code in ["CR", "EN", "VU", "NT", "LC", "DD", "NE", "NA"]],
        n(k.isin(*vocab.THREATENED)).alias("threatened"),
        n(k.isin(*vocab.REDLISTED)).alias("redlisted"),
        n(k.isin(*vocab.ALIEN)).alias("alien"),
        n(yes(F.col("Ansvarsarter"))).alias("ansvarsarter"),
        n(yes(F.col("Andre_spesielt_hensynskrevende_arter"))).alias("andre_spesielt_hensynskrevende"),
        n(yes(F.col("Prioriterte_arter"))).alias("prioriterte"),
        n(yes(F.col("Spesielle_okologiske_former"))).alias("spesielle_okologiske_former"),
    )


def taxonomy_tree(clean: DataFrame) -> DataFrame:
    """Rows and individuals per order, per (order, family) and per (family, species), stacked.

    Grouping sets over the species' totals (not a rollup: the species level leaves out the order).
    """
    species = clean.groupBy("Orden", "Familie", "Navn").agg(F.sum("Antall").alias("_sum"), F.count(F.lit(1)).alias("_n"))
    g = (
        species.groupingSets([["Orden"], ["Orden", "Familie"], ["Familie", "Navn"]], "Orden", "Familie", "Navn")
        .agg(F.grouping_id().alias("_gid"),
             F.coalesce(F.sum("_sum"), F.lit(0)).cast("long").alias("values"),
             F.sum("_n").alias("observations"))
    )
    gid = F.col("_gid")
    # grouping_id bits are (Orden, Familie, Navn), a 1 meaning "not grouped".
    level = F.when(gid == 3, "Orden").when(gid == 1, "Familie").otherwise("Art")
    labels = F.when(gid == 3, F.col("Orden")).when(gid == 1, F.col("Familie")).otherwise(F.col("Navn"))
    parents = F.when(gid == 3, F.lit("")).when(gid == 1, F.col("Orden")).otherwise(F.col("Familie"))
    return g.select(level.alias("level"), labels.alias("labels"), parents.alias("parents"),
                    "values", "observations")


def yearly_totals(clean: DataFrame) -> DataFrame:
    """Sightings and individuals per collection year."""
    return clean.groupBy(F.year("Observert_dato").alias("year")).agg(
        F.count(F.lit(1)).alias("observation_count"),
        F.coalesce(F.sum("Antall"), F.lit(0)).cast("long").alias("individual_count"))


def daily_totals(clean: DataFrame) -> DataFrame:
    """Sightings and individuals per observation date; dates without sightings are absent."""
    return clean.where(F.col("Observert_dato").isNotNull()).groupBy(F.col("Observert_dato").alias("date")).agg(
        F.count(F.lit(1)).alias("daily_obs_count"),
        F.coalesce(F.sum("Antall"), F.lit(0)).cast("long").alias("daily_ind_count"),
    ).withColumn("year", F.year("date"))


def behaviour_totals(clean: DataFrame) -> DataFrame:
    """Individuals and rows per (species, behaviour), nulls forming their own groups."""
    return clean.groupBy("Navn", "Atferd").agg(
        F.coalesce(F.sum("Antall"), F.lit(0)).cast("long").alias("Antall"),
        F.count(F.lit(1)).alias("rows"))


def valued_species(clean: DataFrame) -> DataFrame:
    """Species of conservation value: sightings, individuals and first and last date per
    (scientific name, value class)."""
    return (
        clean.where(F.col("Verdi_M1941").isin(*VALUED_CLASSES))
        .groupBy("Art", "Verdi_M1941").agg(
            F.count(F.lit(1)).alias("observations"),
            F.coalesce(F.sum("Antall"), F.lit(0)).cast("long").alias("individuals"),
            F.min("Observert_dato").alias("first_date"),
            F.max("Observert_dato").alias("last_date"))
    )


def run_summary(enriched: DataFrame) -> DataFrame:
    """Rows, columns (29, the row key not counted), distinct scientific names and rows that
    matched no criteria. ``enriched`` is the clean table plus ``verdi_m1941_nasjonal``."""
    return enriched.agg(
        F.count(F.lit(1)).alias("rows"),
        F.lit(29).cast("long").alias("columns"),
        F.count_distinct(F.struct("Art")).alias("species"),
        F.count_if(F.col("verdi_m1941_nasjonal").isNull()).cast("long").alias("no_criteria_match"),
    )


def criteria_match_kinds(joined: DataFrame) -> DataFrame:
    """Rows and distinct (id text, scientific name) pairs per criteria match kind."""
    return joined.groupBy(F.col("match_kind").alias("kind")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct("validScientificNameId", "validScientificName")).alias("species"))


def map_points(clean: DataFrame, colour_by: str = "Verdi_M1941") -> DataFrame:
    """Positioned rows with a colour class and its draw order; rows without a class are hidden."""
    cls = col(colour_by)
    if colour_by == "Verdi_M1941":
        order = ordinal_rank(cls, vocab.VALUE_DRAW_ORDER, -1)
    elif colour_by == "Atferd":
        order = ordinal_rank(cls, vocab.BEHAVIOUR_DRAW_ORDER, -1)
    elif colour_by == "Navn":
        order = F.lit(0)
    else:
        raise ValueError(f"colour_by must be Verdi_M1941, Navn or Atferd, not {colour_by!r}")
    return (
        clean.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & cls.isNotNull())
        .select("export_row", "latitude", "longitude", cls.cast("string").alias("class"),
                order.cast("int").alias("draw_order"))
    )


def category_points(clean: DataFrame) -> DataFrame:
    """Positioned rows with their red-list category as colour class, and a marker whose area is
    proportional to the number of individuals; the largest has a diameter of 100."""
    rows = clean.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "export_row", "latitude", "longitude", "Navn", "Kategori", "Antall")
    size = 100 * F.sqrt(F.col("Antall") / rows.select(F.max("Antall")).scalar())
    return rows.withColumn("marker_size", F.when(F.col("Antall") > 0, size).otherwise(F.lit(0.0)))
