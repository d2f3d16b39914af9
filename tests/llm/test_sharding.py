from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sightline.llm import sharding


@pytest.mark.parametrize("dimensions,bits", [(2, 3), (3, 2)])
def test_curve_visits_every_cell_once_and_moves_to_a_neighbour(spark, dimensions, bits):
    axes = [F.shiftright("id", bits * i).bitwiseAND(F.lit((1 << bits) - 1)) for i in range(dimensions)]
    cells = spark.range(1 << bits * dimensions).select(F.array(*axes).alias("x"))
    rows = cells.withColumn("at", sharding.hilbert_index(F.col("x"), dimensions, bits)).orderBy("at").collect()
    assert [r["at"] for r in rows] == list(range(len(rows)))
    assert all(sum(abs(a - b) for a, b in zip(p["x"], q["x"])) == 1 for p, q in zip(rows, rows[1:]))


def test_shards_are_even_gapless_and_narrow(spark):
    rows = [(i, None if i % 50 == 0 else f"https://site/{i % 7}", None if i % 60 == 0 else i % 91, "x") for i in range(1000)]
    rows += [(5000, "https://site/1", 3, "x")] * 333
    table = spark.createDataFrame(rows, "id long, source string, size int, cell_ string")
    found = sharding.hilbert_shards(table, ["source", "size"], ["id"], shards=8).toPandas()
    assert len(found) == len(rows)
    sizes = found.groupby("shard").size()
    assert len(sizes) == 8 and sizes.max() - sizes.min() <= 1
    for _, slots in found.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))
    spread = found.groupby("shard")["size"].agg(lambda s: s.max() - s.min())
    assert spread.mean() < 75 and found.groupby("shard")["source"].nunique().mean() < 6


def test_texts_without_a_shared_beginning_are_told_apart(spark):
    rows = [(i, "books" if i % 4 == 0 else f"https://example.org/site/{i % 8}", i % 3) for i in range(2400)]
    found = sharding.hilbert_shards(spark.createDataFrame(rows, "id long, source string, size int"), ["source"], ["id"], shards=8).toPandas()
    # Values in order, each in the shards that its share of the rows fills.
    ordered = found.sort_values(["shard", "slot"]).groupby("shard")["source"].agg(["min", "max", "nunique"])
    assert (ordered["max"].shift().fillna("") <= ordered["min"]).all() and ordered["nunique"].max() <= 2


def test_clashing_columns_are_replaced_or_kept(spark):
    rows = spark.range(40).selectExpr("id", "'a' AS cell", "id AS shard", "7 AS _start", "8 AS _rank", "9 AS _n", "id % 5 AS `a.b`")
    found = sharding.hilbert_shards(rows, ["a.b"], ["id"], shards=4)
    assert found.columns == ["id", "_start", "_rank", "_n", "a.b", "cell", "shard", "slot"]
    assert {tuple(r) for r in found.groupBy("shard", "_start", "_rank", "_n").count().collect()} == {(i, 7, 8, 9, 10) for i in range(4)}


def test_empty_and_single_rows(spark):
    table = spark.createDataFrame([(1, None, None)], "id long, source string, size int")
    assert sharding.hilbert_shards(table.limit(0), ["source", "size"], ["id"]).count() == 0
    assert sharding.hilbert_shards(table, ["source", "size"], ["id"]).select("slot").collect()[0][0] == 0


def test_written_shards_hold_their_rows(spark, scratch):
    table = spark.range(100).withColumn("size", F.col("id") % 10)
    sharded = sharding.hilbert_shards(table, ["size"], ["id"], shards=4)
    sharding.write_shards(sharded, f"{scratch}/shards")
    back = spark.read.parquet(f"{scratch}/shards")
    assert back.count() == 100 and back.where("shard = 2").count() == 25
