"""Species ranking: a metric per species, grouped by category, family or order, with
positions, group totals, group separators, legend order and management markers.

The ranking has one row per species (and per conflicting attribute set), so it
is bounded by the species list rather than by the observations. Group-level
windows are partitioned by the group; positions come from the distributed
position helper rather than a single-partition window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightline.functions import vocab
from sightline.functions.columns import ordinal_rank, yes
from sightline.session import with_positions

METRICS = ("individuals", "observations", "mean")
GROUPS = ("Kategori", "Familie", "Orden")

_ATTRIBUTES = ["Navn", "Kategori", "Familie", "Orden", *vocab.MARKER_FLAGS]


def species_metric(clean: DataFrame, metric: str = "individuals") -> DataFrame:
    """``Total`` per species name: summed individuals, row count or mean individuals."""
    if metric == "individuals":
        total = F.coalesce(F.sum("Antall"), F.lit(0))
    elif metric == "observations":
        total = F.count(F.lit(1))
    elif metric == "mean":
        total = F.avg("Antall")
    else:
        raise ValueError(f"metric must be one of {METRICS}, not {metric!r}")
    return clean.groupBy("Navn").agg(total.cast("double").alias("Total"))


def _group_order(group: str) -> list:
    g = F.col(group)
    if group == "Kategori":
        return [ordinal_rank(g, vocab.RANKING_CATEGORY_ORDER), g.asc_nulls_first()]
    if group in ("Familie", "Orden"):
        return [g.asc_nulls_first()]
    raise ValueError(f"group must be one of {GROUPS}, not {group!r}")


def species_ranking(clean: DataFrame, metric: str = "individuals", group: str = "Kategori") -> DataFrame:
    """Species ranked within groups, with ``x_position``, ``group_value``, ``group_total`` and
    ``species_count``.

    Observations are counted once per species and attribute set; a species with conflicting
    attributes appears once per set, each time with the total of all its sets.
    """
    counts = clean.where(F.col("Navn").isNotNull()).groupBy(*_ATTRIBUTES).agg(
        F.sum("Antall").alias("_sum"), F.count("Antall").alias("_counted"), F.count(F.lit(1)).alias("_rows"))
    # One row per species and attribute set from here on.
    all_ = lambda c: F.sum(c).over(Window.partitionBy("Navn"))
    totals = {"individuals": F.coalesce(all_("_sum"), F.lit(0)), "observations": all_("_rows"),
              "mean": all_("_sum") / F.nullif(all_("_counted"), F.lit(0))}
    if metric not in totals:
        raise ValueError(f"metric must be one of {METRICS}, not {metric!r}")
    ranked = counts.withColumn("Total", totals[metric].cast("double"))
    order = [
        *_group_order(group), F.col("Total").desc_nulls_last(), F.col("Navn").asc(),
        *[F.col(c).asc_nulls_first() for c in _ATTRIBUTES[1:]],
    ]
    positioned = with_positions(ranked, order, "x_position")
    by_group = Window.partitionBy("group_value")
    return positioned.withColumn("group_value", F.col(group)).select(
        "x_position", "Navn", "Kategori", "Familie", "Orden", "Total", "group_value",
        F.sum("Total").over(by_group).alias("group_total"),
        F.count(F.lit(1)).over(by_group).alias("species_count"),
        *vocab.MARKER_FLAGS,
    )


def species_ranking_chart(clean: DataFrame, metric: str = "individuals", group: str = "Kategori") -> DataFrame:
    """The ranking with the columns of its chart."""
    return species_ranking(clean, metric, group).select(
        "x_position", "Navn", "Kategori", "Familie", "Orden", "Total", "group_value", "group_total", "species_count")


def group_summary(ranking: DataFrame) -> DataFrame:
    """Per group: summed metric, species count and first and last species by position."""
    return ranking.groupBy("group_value").agg(
        F.sum("Total").alias("GroupTotal"),
        F.count(F.lit(1)).alias("SpeciesCount"),
        F.min_by("Navn", "x_position").alias("FirstSpecies"),
        F.max_by("Navn", "x_position").alias("LastSpecies"),
    )


def group_boundaries(ranking: DataFrame) -> DataFrame:
    """Last position of each group plus 0.5, leaving out the group that ends the ranking."""
    last = ranking.groupBy("group_value").agg(F.max("x_position").alias("last_position"))
    overall = ranking.select(F.max("x_position")).scalar()
    return last.where(F.col("last_position") != overall).select(
        "group_value", "last_position", (F.col("last_position") + F.lit(0.5)).alias("separator_position"))


def present_groups(ranking: DataFrame, group: str = "Kategori") -> DataFrame:
    """Distinct groups in legend order: preset category order (unlisted codes left out),
    or code-point order of non-null family or order names."""
    values = ranking.select("group_value").distinct()
    if group == "Kategori":
        listed = values.where(F.col("group_value").isin(*vocab.RANKING_CATEGORY_ORDER))
        # At most fourteen rows, so a single ordered window is cheap.
        return listed.select(
            (F.row_number().over(Window.orderBy(
                ordinal_rank(F.col("group_value"), vocab.RANKING_CATEGORY_ORDER))) - 1)
            .cast("long").alias("position"), "group_value")
    named = values.where(F.col("group_value").isNotNull())
    positioned = with_positions(named, [F.col("group_value")])
    return positioned.select("position", "group_value")


def management_markers(ranking: DataFrame) -> DataFrame:
    """One marker per true management flag of each ranked species, stacked above its bar.

    ``offset`` is 5% of the largest Total over all ranking rows (1 if that is not positive);
    it is a scalar subquery, computed once.
    """
    top = ranking.select(F.max("Total")).scalar()
    offset = F.when(top > 0, top * 0.05).otherwise(F.lit(1.0))
    flags = F.array(*[
        F.struct(F.lit(f.replace("_", " ")).alias("Status"), yes(F.col(f)).alias("on")) for f in vocab.MARKER_FLAGS
    ])
    on = F.filter(flags, lambda s: s["on"])
    exploded = ranking.select("x_position", "Navn", "Total", F.posexplode(on).alias("_i", "_m"))
    return exploded.select(
        "x_position", "Navn", F.col("_m.Status").alias("Status"), "Total",
        (F.col("_i") + 1).cast("long").alias("marker_rank"),
        (F.col("Total") + offset * (F.col("_i") + 1)).alias("y_pos"),
    )
