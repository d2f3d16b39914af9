"""Taxonomy documents and the taxonomy dimension.

A stored taxon document is JSON with a ``higherClassification`` array of rank
entries and a ``vernacularNames`` array. These operators parse the documents
once (the snapshot is bounded by the species list, not by the observations)
and attach the result to observations by a size-checked broadcast join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sightline.functions import vocab
from sightline.functions.columns import species_id
from sightline.session import bounded_broadcast

RANK_ENTRY = T.StructType([
    T.StructField("taxonRank", T.StringType()),
    T.StructField("scientificName", T.StringType()),
    T.StructField("scientificNameId", T.LongType()),
])
NAME_ENTRY = T.StructType([
    T.StructField("languageIsoCode", T.StringType()),
    T.StructField("vernacularName", T.StringType()),
])
DOCUMENT = T.StructType([
    T.StructField("scientificNameId", T.LongType()),
    T.StructField("scientificName", T.StringType()),
    T.StructField("taxonRank", T.StringType()),
    T.StructField("higherClassification", T.ArrayType(RANK_ENTRY)),
    T.StructField("vernacularNames", T.ArrayType(NAME_ENTRY)),
])


def parse_documents(payloads: DataFrame) -> DataFrame:
    """Parse the body of every stored document; adds ``doc`` and ``empty`` (no keys at all).

    The parsed table has one row per stored document, as many as ``payloads``.
    """
    return payloads.select(
        "scientificNameId",
        F.from_json("body", DOCUMENT).alias("doc"),
        F.coalesce(F.size(F.json_object_keys("body")) == 0, F.lit(True)).alias("empty"),
    )


def _last_of_rank(hc: Column, rank: str) -> Column:
    return F.try_element_at(F.filter(hc, lambda e: e["taxonRank"] == F.lit(rank)), F.lit(-1))


def rank_name(hc: Column, rank: str) -> Column:
    """Scientific name of the last entry of ``rank``, trimmed of spaces; empty gives null."""
    name = F.trim(_last_of_rank(hc, rank)["scientificName"])
    return F.when(name != "", name)


def norwegian_name(names: Column) -> Column:
    """The first Bokmål entry's name (even when null), else the first Nynorsk entry's, else null."""
    nb = F.try_element_at(F.filter(names, lambda e: e["languageIsoCode"] == F.lit("nb")), F.lit(1))
    nn = F.try_element_at(F.filter(names, lambda e: e["languageIsoCode"] == F.lit("nn")), F.lit(1))
    return F.coalesce(nb, nn)["vernacularName"]


def hierarchy(parsed: DataFrame) -> DataFrame:
    """One row per document: six rank names plus family and order ids."""
    hc = F.col("doc.higherClassification")
    return parsed.select(
        "scientificNameId",
        *[rank_name(hc, r).alias(r) for r in vocab.RANKS],
        _last_of_rank(hc, "Family")["scientificNameId"].alias("family_id"),
        _last_of_rank(hc, "Order")["scientificNameId"].alias("order_id"),
    )


def vernacular(parsed: DataFrame) -> DataFrame:
    """One row per document with its Norwegian name, unchanged."""
    return parsed.select("scientificNameId", norwegian_name(F.col("doc.vernacularNames")).alias("norwegian_name"))


def parent_names(parsed: DataFrame, of: DataFrame | None = None) -> DataFrame:
    """Norwegian family and order names of each document (or of the documents in ``of``),
    followed through its parent ids.

    Two left joins to the (bounded, broadcast) name table; a null or zero parent id
    matches nothing.
    """
    h = hierarchy(parsed if of is None else of)
    names = bounded_broadcast(vernacular(parsed), bound=parsed)
    fam = names.select(F.col("scientificNameId").alias("family_id"), F.col("norwegian_name").alias("FamilieNavn"))
    order = names.select(F.col("scientificNameId").alias("order_id"), F.col("norwegian_name").alias("OrdenNavn"))
    fam_key = F.when(F.col("family_id") != 0, F.col("family_id"))
    order_key = F.when(F.col("order_id") != 0, F.col("order_id"))
    return (
        h.withColumn("_fk", fam_key).withColumn("_ok", order_key)
        .join(fam.withColumnRenamed("family_id", "_fk"), "_fk", "left")
        .join(order.withColumnRenamed("order_id", "_ok"), "_ok", "left")
        .drop("_fk", "_ok")
    )


def taxonomy_dimension(payloads: DataFrame) -> DataFrame:
    """Per stored document: six ranks, parent ids and Norwegian family and order names."""
    return parent_names(parse_documents(payloads))


def export_species_ids(observations: DataFrame) -> DataFrame:
    """Distinct valid species ids of an export (plain integers after trimming spaces)."""
    return (
        observations.select(species_id(F.col("validScientificNameId")).alias("scientificNameId"))
        .where(F.col("scientificNameId").isNotNull()).distinct()
    )


def taxonomy_lookup(observations: DataFrame, payloads: DataFrame) -> DataFrame:
    """Taxonomy per valid species id of the export that has a stored document."""
    dim = taxonomy_dimension(payloads).select(
        "scientificNameId", *vocab.RANKS, "FamilieNavn", "OrdenNavn")
    return export_species_ids(observations).join(dim, "scientificNameId", "inner")


def enrich_taxonomy(observations: DataFrame, payloads: DataFrame, id_col: str = "validScientificNameId") -> DataFrame:
    """Left-join taxonomy to every observation by its parsed id; row count is unchanged.

    The dimension is one row per stored document, so it is counted and broadcast. Its id is made
    unique, which lets Spark leave the join out of reports that use no taxonomy column.
    """
    dim = bounded_broadcast(
        taxonomy_dimension(payloads).select(
            F.col("scientificNameId").alias("_tid"), *vocab.RANKS, "FamilieNavn", "OrdenNavn").dropDuplicates(["_tid"]),
        bound=payloads)
    return (
        observations.withColumn("_tid", species_id(F.col(id_col)))
        .join(dim, "_tid", "left").drop("_tid")
    )


def unresolved_lookups(observations: DataFrame, payloads: DataFrame) -> DataFrame:
    """Species, family and order ids whose document is missing or empty.

    One row per (role, id) with the number of species ids that need it.
    """
    parsed = parse_documents(payloads)
    usable = parsed.where(~F.col("empty")).select("scientificNameId")
    species = export_species_ids(observations)
    h = hierarchy(parsed.where(~F.col("empty")))
    with_doc = species.join(bounded_broadcast(h, bound=payloads), "scientificNameId", "inner")
    wanted = (
        species.select(F.lit("species").alias("role"), "scientificNameId", F.col("scientificNameId").alias("_by"))
        .unionByName(with_doc.select(F.lit("family").alias("role"), F.col("family_id").alias("scientificNameId"),
                                     F.col("scientificNameId").alias("_by")))
        .unionByName(with_doc.select(F.lit("order").alias("role"), F.col("order_id").alias("scientificNameId"),
                                     F.col("scientificNameId").alias("_by")))
        .where(F.col("scientificNameId").isNotNull() & (F.col("scientificNameId") != 0))
    )
    return (
        wanted.join(bounded_broadcast(usable, bound=payloads), "scientificNameId", "left_anti")
        .groupBy("role", "scientificNameId").agg(F.count_distinct("_by").alias("wanted_by"))
    )


def snapshot_delta(observations: DataFrame, payloads: DataFrame) -> DataFrame:
    """Ids the stored documents lack: species ids of the export, and parent ids named by the
    stored documents of those species. Role is ``species`` when the id is a species id."""
    species = export_species_ids(observations)
    stored = payloads.select("scientificNameId").distinct()
    h = hierarchy(parse_documents(payloads))
    parents = (
        species.join(bounded_broadcast(h, bound=payloads), "scientificNameId", "inner")
        .select(F.explode(F.array("family_id", "order_id")).alias("scientificNameId"))
        .where(F.col("scientificNameId").isNotNull() & (F.col("scientificNameId") != 0)).distinct()
        .join(species, "scientificNameId", "left_anti")
    )
    wanted = species.withColumn("role", F.lit("species")).unionByName(parents.withColumn("role", F.lit("parent")))
    return wanted.join(bounded_broadcast(stored, bound=payloads), "scientificNameId", "left_anti")


def usable_answer() -> Column:
    """True for an answer with a status below 400 and a body that is a JSON object with a field."""
    shape = F.schema_of_variant(F.try_parse_json("body"))
    return F.coalesce((F.col("http_status") < 400) & shape.startswith("OBJECT<") & (shape != "OBJECT<>"), F.lit(False))


def refreshed_snapshot(payloads: DataFrame, requests: DataFrame) -> DataFrame:
    """The stored documents with each id's last usable answer in place of its document.

    Failed and empty answers change nothing, and neither does applying the same answers again.
    """
    stored = payloads.select("scientificNameId", F.struct(
        F.lit(False).alias("answered"), "fetched_at", F.lit(None).cast("long").alias("request_id"), "http_status", "body").alias("row"))
    answers = requests.where(usable_answer()).select("scientificNameId", F.struct(
        F.lit(True).alias("answered"), F.col("requested_at").alias("fetched_at"), "request_id", "http_status", "body").alias("row"))
    newest = stored.unionByName(answers).groupBy("scientificNameId").agg(F.max("row").alias("row"))
    return newest.select("scientificNameId", "row.fetched_at", "row.http_status", "row.body")


def fetch_failures(requests: DataFrame) -> DataFrame:
    """Ids that no request of a refresh got a usable document for, per role they were asked for."""
    per_role = requests.groupBy("role", "scientificNameId").agg(
        F.count(F.lit(1)).alias("requests"), F.max(usable_answer()).alias("_usable"),
        F.max(F.struct("requested_at", "request_id", "http_status")).alias("_last"))
    failing = per_role.groupBy("scientificNameId").agg(F.max("_usable").alias("_any")).where(~F.col("_any"))
    status = F.col("_last.http_status")
    return per_role.join(failing, "scientificNameId", "left_semi").select(
        "role", "scientificNameId", "requests", status.alias("http_status"),
        F.when(status.isNull() | (status >= 400), "error").otherwise("empty").alias("problem"))
