"""Parsing taxon documents: repeated ranks, empty names, Norwegian name precedence."""

from __future__ import annotations

import json

from sightline.operators.taxonomy import enrich_taxonomy, hierarchy, parent_names, parse_documents, snapshot_delta, vernacular


def doc(i, ranks, names, rank="Species"):
    return (i, json.dumps({
        "scientificNameId": i, "scientificName": f"Taxon {i}", "taxonRank": rank,
        "higherClassification": [{"taxonRank": r, "scientificName": n, "scientificNameId": k} for r, n, k in ranks],
        "vernacularNames": [{"languageIsoCode": lang, "vernacularName": v} for lang, v in names],
    }))


def payloads(spark, rows):
    return spark.createDataFrame(rows, "scientificNameId long, body string")


def test_last_rank_wins_and_empty_becomes_null(spark):
    p = payloads(spark, [
        doc(1, [("Kingdom", "Animalia", 100), ("Family", "Firstidae", 5), ("Family", "  Lastidae ", 6),
                ("Genus", "", 7), ("Superfamily", "Xoidea", 8)], []),
        doc(2, [("Order", "Ordo", 9), ("Family", "Real", 10), ("Family", "", 11)], []),
    ])
    rows = {r["scientificNameId"]: r for r in hierarchy(parse_documents(p)).collect()}
    assert rows[1]["Family"] == "Lastidae" and rows[1]["family_id"] == 6
    assert rows[1]["Genus"] is None and rows[1]["Order"] is None and rows[1]["order_id"] is None
    assert rows[2]["Family"] is None and rows[2]["family_id"] == 11 and rows[2]["order_id"] == 9


def test_norwegian_name_precedence(spark):
    p = payloads(spark, [
        doc(1, [], [("en", "Eng"), ("nn", "nynorsk"), ("nb", "bokmål"), ("nb", "second")]),
        doc(2, [], [("nb", None), ("nn", "nynorsk")]),
        doc(3, [], [("nn", " nynorsk ")]),
        doc(4, [], [("en", "only english")]),
        (5, "{}"),
    ])
    rows = {r[0]: r[1] for r in vernacular(parse_documents(p)).collect()}
    assert rows == {1: "bokmål", 2: None, 3: " nynorsk ", 4: None, 5: None}


def test_parent_names_skip_zero_and_missing(spark):
    p = payloads(spark, [
        doc(1, [("Order", "O", 20), ("Family", "F", 10)], []),
        doc(2, [("Order", "O", 0), ("Family", "F", 99)], []),
        doc(10, [], [("nb", "familien")], rank="Family"),
        doc(20, [], [("nn", "ordenen")], rank="Order"),
    ])
    parsed = parse_documents(p)
    rows = {r["scientificNameId"]: r for r in parent_names(parsed).collect()}
    assert rows[1]["FamilieNavn"] == "familien" and rows[1]["OrdenNavn"] == "ordenen"
    assert rows[2]["FamilieNavn"] is None and rows[2]["OrdenNavn"] is None


def test_snapshot_delta_lists_missing_species_and_parents(spark):
    obs = spark.createDataFrame([("1",), ("2",), (" 3 ",), ("junk",), (None,), ("1",)], "validScientificNameId string")
    p = payloads(spark, [doc(1, [("Order", "O", 20), ("Family", "F", 10)], []), doc(10, [], [])])
    got = sorted((r[0], r[1]) for r in snapshot_delta(obs, p).collect())
    assert got == [(2, "species"), (3, "species"), (20, "parent")]


def test_taxonomy_join_keeps_the_row_count_and_goes_when_unused(spark):
    obs = spark.createDataFrame([(1, "1"), (2, " 1 "), (3, "7"), (4, None)], "export_row long, validScientificNameId string")
    one = doc(1, [("Order", "O", 20), ("Family", "F", 10)], [])
    family = doc(10, [], [("nb", "familien")], rank="Family")
    joined = enrich_taxonomy(obs, payloads(spark, [one, one, family, family]))
    assert sorted((r["export_row"], r["Family"], r["FamilieNavn"]) for r in joined.collect()) == [
        (1, "F", "familien"), (2, "F", "familien"), (3, None, None), (4, None, None)]
    plan = joined.groupBy("validScientificNameId").count()._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan
