"""Breeding sites and connected components, against plain searches of all pairs."""

from __future__ import annotations

import datetime
import math
import random

import numpy as np
import pytest

from sightline.operators.components import components
from sightline.operators.sites import breeding_sites, within

SCHEMA = "export_row long, Art string, Atferd string, Observert_dato date, Verdi_M1941 string, geometry string"


def joined(nodes: list, linked) -> dict:
    """The least node that each node reaches."""
    found = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if found[b] < found[a] and linked(a, b):
                    found[a], changed = found[b], True
    return found


def test_components_of_chains_rings_and_a_hub(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    links = chain + [(7, 3), (3, 5), (5, 7), (9, 9)] + [(1000 + i, 2000) for i in range(40)]
    both = set(links) | {(b, a) for a, b in links}
    want = joined(sorted({n for pair in links for n in pair}), lambda a, b: (a, b) in both)
    got = components(spark.createDataFrame(random.Random(1).sample(links, len(links)), "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in got} == want and len(got) == len(want)


@pytest.mark.parametrize("gap, near", [(9.9, True), (10.0, True), (10.1, False)])
def test_large_point_sets_near_each_other(gap, near):
    grid = np.array([(x / 10, y / 10) for x in range(100) for y in range(100)]).T
    assert within(grid, grid + np.array([[9.9 + gap], [0]]), 10.0 + 1e-9) is near


@pytest.mark.parametrize("distance", [200.0, 500.0])
def test_sites_equal_a_search_of_all_pairs(spark, distance):
    rng = random.Random(4)
    rows = [(i, rng.choice(["Alle alle", "Bubo bubo"]), rng.choice(["reproductive", "possiblereproductive"]),
             datetime.date(rng.randint(1995, 2003), 5, 1), rng.choice(["Stor verdi", "Noe verdi", None]),
             (rng.randrange(0, 9000, 50), rng.randrange(0, 4000, 50))) for i in range(220)]
    # A chain whose ends lie far apart, a step of exactly the distance, and repeated places.
    rows += [(300 + i, "Cuculus", "reproductive", datetime.date(2000, 1, 1), None, (20000 + i * int(distance), -70)) for i in range(12)]
    rows += [(400 + i, "Cuculus", "reproductive", datetime.date(2001, 1, 1), "Ingen", (-500, -500)) for i in range(3)]
    at = {r[0]: r for r in rows}
    site = joined(list(at), lambda a, b: at[a][1] == at[b][1] and math.dist(at[a][5], at[b][5]) <= distance)
    ignored = [(900, "Alle alle", "foraging", datetime.date(2000, 1, 1), None, "POINT (1 1)"), (901, None, "reproductive", None, None, "POINT (1 1)"),
               (902, "Alle alle", "reproductive", datetime.date(2000, 1, 1), None, "POINT (1 x)"), (903, "Alle alle", "reproductive", None, None, None)]
    table = spark.createDataFrame([(*r[:5], f"POINT ({r[5][0]} {r[5][1]})") for r in rows] + ignored, SCHEMA)
    got = {r["site_id"]: r for r in breeding_sites(table, distance).collect()}
    assert set(got) == set(site.values())
    order = ["Stor verdi", "Noe verdi", "Ingen", None]
    for key, r in got.items():
        members = [at[i] for i, s in site.items() if s == key]
        years = {m[3].year for m in members}
        assert (r["Art"], r["sightings"], r["confirmed"]) == (at[key][1], len(members), sum(m[2] == "reproductive" for m in members))
        assert (r["years"], r["first_year"], r["last_year"]) == (len(years), min(years), max(years))
        assert r["Verdi_M1941"] == min((m[4] for m in members), key=order.index)
        assert (r["x"], r["y"]) == tuple(pytest.approx(sum(m[5][i] for m in members) / len(members)) for i in (0, 1))
