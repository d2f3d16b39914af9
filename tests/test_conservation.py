"""Red-list value, criteria normalisation, the id-then-name join and the summary."""

from __future__ import annotations

from pyspark.sql import functions as F

from sightline.functions import vocab
from sightline.operators.conservation import criteria_join, criteria_summary, normalize_criteria, redlist_value

CRITERIA_SCHEMA = ", ".join(
    ["vitenskapelig_navn_id long", "vitenskapelig_navn string", "forvaltningsverdi string"]
    + [f"{src} int" for _, _, src in vocab.CRITERIA])
OBS_SCHEMA = "export_row long, category string, validScientificNameId string, validScientificName string"


def criteria_row(i, name, value, **flags):
    return (i, name, value, *[flags.get(src) for _, _, src in vocab.CRITERIA])


def test_redlist_value(spark):
    codes = ["CR", "EN", "VU", "NT", "LC", "RE", "DD", "NA", "Unknown", "cr", " LC", None, "XX"]
    df = spark.createDataFrame([(c,) for c in codes], "c string")
    got = [r[0] for r in df.select(redlist_value(F.col("c"))).collect()]
    assert got == ["Svært stor verdi", "Svært stor verdi", "Stor verdi", "Middels verdi", "Noe verdi",
                   "Ingen", "Ingen", "Ingen", "Ingen", None, None, None, None]


def test_normalize_replaces_dash_and_maps_flags(spark):
    crit = spark.createDataFrame([
        criteria_row(1, "A a", "-", kriterium_dd=1, kriterium_ansvarsart=2),
        criteria_row(None, "B b", "Stor verdi - lokalt", kriterium_fredete_arter=1),
    ], CRITERIA_SCHEMA)
    rows = normalize_criteria(crit).orderBy(F.col("name")).collect()
    assert rows[0]["verdi_m1941_nasjonal"] == "Ingen"
    assert rows[0]["Datamangel"] == "Ja" and rows[0]["Ansvarsarter"] == "Nei"
    assert rows[1]["verdi_m1941_nasjonal"] == "Stor verdi Ingen lokalt"
    assert rows[1]["Fredete_arter"] == "Ja" and rows[1]["id"] is None


def test_id_match_beats_name_match_and_nulls_never_match(spark):
    # Made-up criteria and observation rows covering each match case.
    crit = spark.createDataFrame([
        criteria_row(10, "Other name", "Ingen"),
        criteria_row(None, "Name only", "Stor verdi", kriterium_prioriterte_arter=1),
        criteria_row(20, "Both", "Middels verdi", kriterium_hensynskrevende_arter=1),
    ], CRITERIA_SCHEMA)
    obs = spark.createDataFrame([
        (1, "LC", "10", "Name only"),      # id match (Nei everywhere) beats the name match (Ja)
        (2, "VU", None, "Name only"),      # name match
        (3, "NT", "junk", None),           # no match: red-list value
        (4, "CR", " 20 ", "Both"),         # id after trimming
        (5, "EN", None, None),             # null keys never match
        (6, "LC", "10", "Name only"),      # repeated row stays
    ], OBS_SCHEMA)
    rows = {r["export_row"]: r for r in criteria_join(obs, crit).withColumn("s", criteria_summary()).collect()}
    assert len(rows) == 6
    assert rows[1]["Verdi_M1941"] == "Ingen" and rows[1]["Prioriterte_arter"] == "Nei"
    assert rows[1]["match_kind"] == "id"
    assert rows[2]["Verdi_M1941"] == "Stor verdi" and rows[2]["Prioriterte_arter"] == "Ja"
    assert rows[2]["match_kind"] == "name" and rows[2]["s"] == "Prioriterte arter"
    assert rows[3]["Verdi_M1941"] == "Middels verdi" and rows[3]["verdi_m1941_nasjonal"] is None
    assert rows[3]["s"] == "Nei" and rows[3]["match_kind"] == "none"
    assert rows[4]["Verdi_M1941"] == "Middels verdi" and rows[4]["Hensynskrevende_arter"] == "Ja"
    assert rows[5]["Verdi_M1941"] == "Svært stor verdi" and rows[5]["match_kind"] == "none"


def test_summary_lists_exact_ja_in_order(spark):
    cols = [c for c, _, _ in vocab.CRITERIA]
    values = {c: "Nei" for c in cols}
    values.update({"Fremmede_arter": "Ja", "Ansvarsarter": "Ja", "Datamangel": "ja", "Fredete_arter": " Ja"})
    df = spark.createDataFrame([tuple(values[c] for c in cols)], ", ".join(f"{c} string" for c in cols))
    assert df.select(criteria_summary()).first()[0] == "Ansvarsarter, Fremmede arter"
