"""Taxon snapshot refresh and paged download with made-up transports (no network)."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from sightline.operators.taxonomy import snapshot_delta
from sightline.sources.feature_service import download_pages
from sightline.sources.taxon_service import refresh_snapshot


def made_up_documents():
    """Made-up taxon documents: two species, their family and order, and one failing id."""
    def doc(i, rank, parents):
        return json.dumps({"scientificNameId": i, "scientificName": f"Taxon {i}", "taxonRank": rank,
                           "higherClassification": [{"taxonRank": r, "scientificName": f"T{k}", "scientificNameId": k}
                                                    for r, k in parents],
                           "vernacularNames": [{"languageIsoCode": "nb", "vernacularName": f"navn {i}"}]})
    return {1: doc(1, "Species", [("Order", 20), ("Family", 10)]), 2: doc(2, "Species", [("Family", 10)]),
            10: doc(10, "Family", [("Order", 20)]), 20: doc(20, "Order", [])}


def transport_for(docs):
    def transport(i):
        body = docs.get(int(i))
        return (200, body) if body is not None else (404, None)
    return transport


def test_refresh_fetches_species_then_parents_and_a_rerun_fetches_nothing(spark, scratch):
    obs = spark.createDataFrame([("1",), ("2",), (" 2 ",), ("junk",), (None,)], "validScientificNameId string")
    snapshot = os.path.join(scratch, "snapshot")
    stored = refresh_snapshot(spark, obs, snapshot, transport_for(made_up_documents()), tasks=2,
                              requests_per_second=1000.0)
    assert sorted(r[0] for r in stored.select("scientificNameId").collect()) == [1, 2, 10, 20]
    assert snapshot_delta(obs, stored).count() == 0
    again = refresh_snapshot(spark, obs, snapshot, transport_for({}), tasks=2, requests_per_second=1000.0)
    assert again.count() == 4


def test_refresh_fails_naming_ids_that_stay_empty(spark, scratch):
    from sightline.operators.quality import ContractError
    obs = spark.createDataFrame([("1",), ("3",)], "validScientificNameId string")
    with pytest.raises(ContractError, match="3"):
        refresh_snapshot(spark, obs, os.path.join(scratch, "snap"), transport_for(made_up_documents()),
                         tasks=2, requests_per_second=1000.0)


def made_up_service(n: int, short_every: int | None = None, dead_from: int | None = None):
    """A made-up paged service of ``n`` square features; pages may come back short or empty."""
    feats = [{"type": "Feature", "id": i, "properties": {"OBJECTID": i, "ecotype": 4},
              "geometry": {"type": "Polygon", "coordinates": [[[i, 0], [i + 1, 0], [i + 1, 1], [i, 0]]]}}
             for i in range(n)]

    def count(envelope):
        return n

    def page(envelope, offset, limit):
        if dead_from is not None and offset >= dead_from:
            return json.dumps({"features": []})
        take = max(1, limit // 2) if short_every else limit
        return json.dumps({"features": feats[offset:offset + take]})

    return count, page


def test_download_reads_short_pages_until_full(spark, scratch):
    count, page = made_up_service(45, short_every=1)
    pages = download_pages(spark, (0, 0, 1, 1), count, page, os.path.join(scratch, "pages"), page_size=10, tasks=3,
                           requests_per_second=1000.0)
    ids = pages.select(F.explode(F.from_json("body", "struct<features:array<struct<id:long>>>").features.id))
    assert sorted(r[0] for r in ids.collect()) == list(range(45))
    assert pages.count() == 5


def test_download_fails_on_a_page_that_stays_short(spark, scratch):
    count, page = made_up_service(30, short_every=1, dead_from=25)
    with pytest.raises(Exception, match="stopped at"):
        download_pages(spark, (0, 0, 1, 1), count, page, os.path.join(scratch, "pages"), page_size=10, tasks=2,
                       requests_per_second=1000.0)


def test_download_keeps_features_behind_repeated_ones(spark, scratch):
    count, page = made_up_service(40)

    def repeating(envelope, offset, limit):
        """A made-up service that begins each page with up to five features sent before."""
        return page(envelope, max(0, offset - 5), limit)

    pages = download_pages(spark, (0, 0, 1, 1), count, repeating, os.path.join(scratch, "pages"), page_size=10, tasks=2,
                           requests_per_second=1000.0)
    ids = pages.select(F.explode(F.from_json("body", "struct<features:array<struct<id:long>>>").features.id))
    assert sorted(r[0] for r in ids.collect()) == list(range(40))


def test_download_fails_when_fewer_features_exist_than_reported(spark, scratch):
    _, page = made_up_service(30)

    def wrapping(envelope, offset, limit):
        """A made-up service that sends early features again instead of an empty page."""
        return page(envelope, offset % 30, limit)

    with pytest.raises(RuntimeError, match="reported 35"):
        download_pages(spark, (0, 0, 1, 1), lambda e: 35, wrapping, os.path.join(scratch, "pages"), page_size=10, tasks=2,
                       requests_per_second=1000.0)
