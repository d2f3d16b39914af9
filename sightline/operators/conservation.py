"""Red-list value, criteria normalisation, the id-then-name criteria join and the
criteria summary.

The criteria table is a bounded dimension (one row per species of national
management interest). It is normalised before joining, so that a ``Nei`` from
an id match beats a ``Ja`` from a name match, and it is joined twice with
equality keys (never an ``OR`` join, which would need a nested loop).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.functions import vocab
from sightline.functions.columns import species_id
from sightline.session import bounded_broadcast

FLAGS = [c for c, _, _ in vocab.CRITERIA]


def redlist_value(category: Column) -> Column:
    """Value class from a red-list category alone; codes compare exactly, others give null."""
    expr = F.when(category.isin(*[k for k, v in vocab.REDLIST_VALUE.items() if v == "Svært stor verdi"]),
                  F.lit("Svært stor verdi"))
    for code, value in vocab.REDLIST_VALUE.items():
        if value != "Svært stor verdi":
            expr = expr.when(category == F.lit(code), F.lit(value))
    rest = [c for c in vocab.CATEGORIES if c not in vocab.REDLIST_VALUE]
    return expr.when(category.isin(*rest), F.lit(vocab.NO_VALUE))


def normalize_criteria(criteria: DataFrame) -> DataFrame:
    """Rename to the working form; every '-' in the value becomes Ingen; flags 1 give Ja, else Nei."""
    return criteria.select(
        F.col("vitenskapelig_navn_id").cast("long").alias("id"),
        F.col("vitenskapelig_navn").alias("name"),
        F.replace(F.col("forvaltningsverdi"), F.lit("-"), F.lit(vocab.NO_VALUE)).alias("verdi_m1941_nasjonal"),
        *[F.when(F.col(src) == 1, F.lit("Ja")).otherwise(F.lit("Nei")).alias(out)
          for out in vocab.CRITERIA_TABLE_ORDER
          for c, _, src in vocab.CRITERIA if c == out],
    )


def _one_per_key(norm: DataFrame, key: str) -> DataFrame:
    """One criteria row per non-null key, so the join never multiplies observations.

    Non-null keys are promised unique; should a key repeat anyway, the least row wins.
    """
    cols = ["verdi_m1941_nasjonal", *vocab.CRITERIA_TABLE_ORDER]
    return (
        norm.where(F.col(key).isNotNull())
        .groupBy(key).agg(F.min(F.struct(*cols)).alias("_v"))
        .select(key, *[F.col(f"_v.{c}").alias(c) for c in cols])
    )


def criteria_join(observations: DataFrame, criteria: DataFrame,
                  id_col: str = "validScientificNameId", name_col: str = "validScientificName",
                  category_col: str = "category") -> DataFrame:
    """Attach the national value and eight flags, matching by id first, then by name.

    Adds ``verdi_m1941_nasjonal`` (null when neither key matched), ``match_kind``
    (id, name or none), ``Verdi_M1941`` (national value, else the red-list value)
    and the eight flags (Nei when unmatched). The row count never changes.
    """
    norm = normalize_criteria(criteria)
    cols = ["verdi_m1941_nasjonal", *vocab.CRITERIA_TABLE_ORDER]
    by_id = bounded_broadcast(_one_per_key(norm, "id").select(
        F.col("id").alias("_cid"), F.lit(True).alias("_hit_id"), *[F.col(c).alias(f"_i_{c}") for c in cols]),
        bound=criteria)
    by_name = bounded_broadcast(_one_per_key(norm, "name").select(
        F.col("name").alias("_cname"), F.lit(True).alias("_hit_name"), *[F.col(c).alias(f"_n_{c}") for c in cols]),
        bound=criteria)
    joined = (
        observations
        .withColumn("_cid", species_id(F.col(id_col)))
        .withColumn("_cname", F.col(name_col))
        .join(by_id, "_cid", "left")
        .join(by_name, "_cname", "left")
    )
    national = F.coalesce(F.col("_i_verdi_m1941_nasjonal"), F.col("_n_verdi_m1941_nasjonal"))
    kind = (F.when(F.col("_hit_id"), F.lit("id")).when(F.col("_hit_name"), F.lit("name"))
            .otherwise(F.lit("none")))
    out = joined.select(
        *[F.col(f"`{c}`") for c in observations.columns],
        national.alias("verdi_m1941_nasjonal"),
        kind.alias("match_kind"),
        F.coalesce(national, redlist_value(F.col(category_col))).alias("Verdi_M1941"),
        *[F.coalesce(F.col(f"_i_{c}"), F.col(f"_n_{c}"), F.lit("Nei")).alias(c) for c in vocab.CRITERIA_TABLE_ORDER],
    )
    return out


def criteria_summary(flags: list[str] | None = None) -> Column:
    """Names of the criteria whose flag is exactly 'Ja', in summary order, joined by ', '; else Nei."""
    listed = [F.when(F.col(c) == F.lit("Ja"), F.lit(label)) for c, label, _ in vocab.CRITERIA
              if flags is None or c in flags]
    return F.coalesce(F.nullif(F.concat_ws(", ", *listed), F.lit("")), F.lit("Nei"))


def criteria_conflicts(observations: DataFrame, criteria: DataFrame) -> DataFrame:
    """Criteria rows whose id and name point at different species, with the observations of either match."""
    seen = observations.groupBy(species_id(F.col("validScientificNameId")).alias("id"), F.col("validScientificName").alias("name")).agg(
        F.count(F.lit(1)).alias("n"))
    keys = ["vitenskapelig_navn_id", "vitenskapelig_navn"]
    rows = criteria.select(*keys).dropna().distinct()

    def matched(on: str, key: str, other: str, other_key: str, name: str) -> DataFrame:
        differs = F.coalesce(F.col(other) != F.col(other_key), F.lit(False))
        return rows.join(seen, F.col(on) == F.col(key)).groupBy(*keys).agg(F.sum("n").alias(name), F.max(differs).alias(f"{name}_differs"))

    both = (rows.join(matched("id", keys[0], "name", keys[1], "rows_by_id"), keys, "left")
            .join(matched("name", keys[1], "id", keys[0], "rows_by_name"), keys, "left"))
    count = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return both.where("rows_by_id_differs or rows_by_name_differs").select(*keys, count("rows_by_id"), count("rows_by_name"))
