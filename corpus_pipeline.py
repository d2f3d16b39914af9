"""From raw documents to packed training sequences, stage by stage.

Each stage takes all documents that the one before it kept and is written to the shared folder
before the next one begins, so a stage can be repeated by itself.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.common import staged
from sightline.llm.decontamination import leaks
from sightline.llm.near_dedup import one_of_each_group
from sightline.llm.packing import packed_documents
from sightline.llm.quality import ACCEPTED, quality_score, trained_on_labels
from sightline.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = trained_on_labels(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(quality_score(F.col("text"), model) >= ACCEPTED)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    return one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark. Texts are told apart by a hash, since ids may be
    missing or repeated."""
    texts = docs.select(F.xxhash64("text").alias("leaking"), "text")
    found = staged(leaks(texts, read_table(spark, sf_dir, "benchmark"), "leaking").select("leaking").distinct(), "leaking-texts")
    return docs.join(found, F.xxhash64(docs["text"]) == found["leaking"], "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents in sequences of 2048 tokens."""
    return packed_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("SimHash near-dedup", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data-set folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
