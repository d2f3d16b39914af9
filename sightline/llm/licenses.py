"""Licence notices in documents: a trained paragraph classifier whose finds a template confirms.

A multinomial logistic regression over hashed words and word pairs tells licence families from
ordinary paragraphs. It learns from standard notices, each in many versions with words left out,
and from a bounded sample of corpus lines. The least probability that counts as a find is
calibrated on every ordinary line of the corpus, so that ordinary text stays unknown. A find also has to
hold most of the words of one of the family's notices, whatever version numbers it gives.

A paragraph is a run of lines that each hold a word. A line that is a notice by itself is a find.
A notice wrapped over several lines is found as the whole paragraph or, where other text stands
directly against it, as the lines that hold it.

Defined cases: null and empty texts have no paragraphs; repeated documents are reported each; text
that no notice confirms is left out, whatever its probability. Lines belong to one find at most,
and a family that some lines of a paragraph show is not reported again for its other lines, unless
one of them is a notice by itself.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.common import bound, staged
from sightline.sources.tables import read_table

# Standard notices by licence family; the first family stands for text that is no notice.
UNKNOWN = "unknown"
NOTICES = {
    "AGPL": ["Licensed under the GNU Affero General Public License, version 3.",
             "under the terms of the GNU Affero General Public License as published by the Free Software Foundation"],
    "Apache": ["Licensed under the Apache License, Version 2.0.",
               "SPDX-License-Identifier: Apache-2.0",
               "you may not use this file except in compliance with the License. You may obtain a copy at apache.org licenses LICENSE-2.0"],
    "BSD": ["Released under the BSD 3-Clause License.", "SPDX-License-Identifier: BSD-3-Clause",
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"],
    "CC-BY": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-NC": ["Licensed under CC BY-NC 4.0.",
                 "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC-BY-SA": ["Licensed under CC BY-SA 4.0.",
                 "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC0": ["Released under CC0 1.0 Universal.", "dedicated to the public domain under the Creative Commons Zero licence"],
    "GPL": ["This work is licensed under the GNU General Public License, version 3.",
            "Licensed under the GNU General Public License, version 3.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
            "SPDX-License-Identifier: GPL-3.0-or-later"],
    "LGPL": ["Licensed under the GNU Lesser General Public License, version 2.1.",
             "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"],
    "MIT": ["Released under the MIT License.", "SPDX-License-Identifier: MIT",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"],
    "MPL": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
            "Licensed under the Mozilla Public License 2.0."],
    "Proprietary": ["All rights reserved. No part of this publication may be reproduced without written permission.",
                    "Copyright. All rights reserved."],
}
FAMILIES = [UNKNOWN, *NOTICES]
FEATURES = 1 << 14
VERSIONS = 24
# About so many ordinary lines are learnt from at most.
SAMPLE = 4000
# Share of all ordinary lines that may reach the least probability, and how finely that share is measured.
FALSE_FINDS = 0.0005
FINENESS = 100_000
OVERLAP = 0.7
# Every standard notice has one of these; single words, since a notice may be wrapped anywhere.
LICENSING_WORDS = ["license", "licence", "copyright", "reserved", "spdx", "domain", "redistribut", "hereby"]
# CC or CC0 as a word; the letters stand first, so that a search skips quickly to them.
CREATIVE_COMMONS = r"cc(?<=\bcc)0?\b"
LICENSING = "|".join([*LICENSING_WORDS, CREATIVE_COMMONS])
# Without any of these, a text lacks too much of every standard notice to be confirmed by it.
MARKS = ("(?<![a-z])(?:licen|gnu|spdx|reserved|copyright|commons|redistribut|binary|modification|permitted|conditions|hereby|granted|"
         "obtaining|associated|documentation|reproduced|publication|under|released|software|foundation|compliance|obtain|"
         "universal|creative|domain|mozilla|program|modify|public|subject)")
# A wrapped notice among other text has at most so many lines, one for each word of the longest
# standard notice, and so many words, several times those of that notice.
WRAPPED_LINES = 24
WRAPPED_WORDS = 120
WORD = r"[\p{L}\p{N}]"
# A run of letters and digits that has a letter.
LETTERED = r"(?=\p{N}*\p{L})[\p{L}\p{N}]+"


def paragraphs(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(id, first, lines)`` of every paragraph, ``first`` being the number of its first line."""

    def cut(all_lines: Column) -> Column:
        worded = F.transform(all_lines, lambda line: line.rlike(WORD))
        edges = lambda has, step: F.filter(F.sequence(F.lit(0), F.size(has) - 1),
                                           lambda i: F.get(has, i) & ~F.coalesce(F.get(has, i + step), F.lit(False)))
        both = bound(worded, lambda has: F.struct(edges(has, -1).alias("first"), edges(has, 1).alias("last")))
        return bound(both, lambda e: F.transform(e["first"], lambda first, i: F.struct(
            first.alias("first"), F.slice(all_lines, first + 1, F.get(e["last"], i) - first + 1).alias("lines"))))

    found = docs.where(F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.explode(bound(F.split(text_col, "\n"), cut)).alias("p"))
    return found.select("id", "p.first", "p.lines")


def ordinary_lines(found: DataFrame) -> DataFrame:
    """``(id, line, text)`` of every line of the paragraphs ``found`` that do not mention licensing. The
    other paragraphs may hold a notice, so none of their lines is an example of ordinary text."""
    text = F.lower(F.array_join("lines", "\n"))
    # Plain words are found several times faster one by one than as the choices of a pattern.
    mentioned = reduce(Column.__or__, (F.contains(text, F.lit(word)) for word in LICENSING_WORDS)) | text.rlike(CREATIVE_COMMONS)
    return (found.where(~mentioned).select("id", "first", F.posexplode("lines").alias("i", "text"))
            .select("id", (F.col("first") + F.col("i")).alias("line"), "text"))


def _grams(text: Column) -> Column:
    """The words of a text and the pairs of words that follow each other, numbers left out."""
    # The last word is paired with nothing and stays as it is.
    pairs = lambda w: F.zip_with(w, F.slice(w, F.lit(2), F.size(w)), lambda a, b: F.concat_ws(" ", a, b))
    return bound(F.regexp_extract_all(F.lower(text), F.lit(LETTERED), F.lit(0)), lambda w: F.array_union(w, pairs(w)))


def _features(rows: DataFrame) -> DataFrame:
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="grams", outputCol="features").transform(
        rows.withColumn("grams", _grams(F.col("text"))))


def notices(spark: SparkSession) -> DataFrame:
    """The standard notices, one row each, with the number of their family."""
    return spark.createDataFrame([(FAMILIES.index(f), t) for f, texts in NOTICES.items() for t in texts], "label int, text string")


def train(plain: DataFrame) -> tuple[LogisticRegressionModel, float]:
    """The classifier, learnt from the notices and about ``SAMPLE`` of the ordinary lines ``plain``, and the
    least probability of a find, which all of ``plain`` decide."""
    known = notices(plain.sparkSession)
    # Only about four times as many rows as are wanted reach the sort, however large the corpus.
    share = int(min(1.0, 8 * SAMPLE / max(1, plain.count())) * (1 << 30))
    chosen = F.xxhash64(*plain.columns)
    sample = staged(plain.where(F.pmod(chosen, F.lit(1 << 30)) < share).orderBy(chosen).limit(2 * SAMPLE).select("text"), "ordinary-lines")
    # Half of all lines are never learnt from, so that even in a small corpus unseen lines decide as well.
    learnt = sample.where(F.pmod(F.xxhash64("text", F.lit(1)), F.lit(2)) == 0).select(F.lit(0).alias("label"), "text")
    version = F.explode(F.sequence(F.lit(0), F.lit(VERSIONS - 1)))
    some = F.filter(F.split("text", " "), lambda w: (F.col("v") == 0) | (F.pmod(F.xxhash64(w, F.col("v")), F.lit(6)) > 0))
    varied = known.withColumn("v", version).select("label", F.array_join(some, " ").alias("text"))
    model = LogisticRegression(family="multinomial", regParam=1e-3, maxIter=40).fit(
        staged(_features(varied.unionByName(learnt)).select("label", "features"), "notice-features"))
    best = _scores(model, plain).agg(F.percentile_approx("best.probability", 1 - FALSE_FINDS, FINENESS)).first()[0]
    return model, max(0.5, best or 0.0)


def _scores(model: LogisticRegressionModel, rows: DataFrame) -> DataFrame:
    """``rows`` with their likeliest licence family as ``best.label`` and its ``best.probability``."""
    scored = model.transform(_features(rows)).withColumn("p", vector_to_array("probability"))
    each = F.transform("p", lambda p, i: F.struct(F.when(i == 0, -1.0).otherwise(p).alias("probability"), i.alias("label")))
    return scored.withColumn("best", F.array_max(each)).drop("features", "rawPrediction", "probability", "prediction", "p")


def _holding(rows: DataFrame, known: DataFrame) -> DataFrame:
    """The ``rows`` whose ``text`` holds most of a standard notice, with each family's largest share as ``shares``."""
    share = lambda held: lambda t: F.size(F.array_intersect(t, held)) / F.size(t)
    # Only what some notice holds is compared with each of them.
    shares = bound(F.array_intersect(_grams(F.col("text")), F.col("terms")), lambda held: F.transform(
        "known", lambda family: F.array_max(F.transform(family["templates"], share(held)))))
    return (rows.where(F.lower("text").rlike(MARKS)).crossJoin(F.broadcast(known))
            .withColumn("shares", shares).where(F.array_max("shares") >= OVERLAP).drop("known", "terms"))


def _runs(found: DataFrame) -> DataFrame:
    """Every line of the paragraphs ``(key, first, lines)``, every whole paragraph, and the runs of
    lines that a wrapped notice may take up, as ``(key, line, beyond, whole, text)``."""
    starts = F.transform("lines", lambda _, i: F.struct(
        (F.col("first") + i).alias("line"), F.slice("lines", i + 1, WRAPPED_LINES).alias("part")))
    parts = found.select("key", F.explode(starts).alias("s")).select("key", "s.line", "s.part")
    some = (parts.select("key", "line", "part", F.explode(F.sequence(F.lit(1), F.size("part"))).alias("n"))
            .select("key", "line", (F.col("line") + F.col("n")).alias("beyond"), F.lit(False).alias("whole"),
                    F.array_join(F.slice("part", F.lit(1), F.col("n")), "\n").alias("text"))
            .where((F.col("beyond") == F.col("line") + 1) | (F.size(F.split("text", r"\s+")) <= WRAPPED_WORDS)))
    whole = found.where(F.size("lines") > 1).select(
        "key", F.col("first").alias("line"), (F.col("first") + F.size("lines")).alias("beyond"), F.lit(True).alias("whole"),
        F.array_join("lines", "\n").alias("text"))
    return some.unionByName(whole)


def _apart(finds: Column) -> Column:
    """The finds of a paragraph that stand: single lines, then others that share no line or family with them."""
    single = lambda f: f["beyond"] == f["line"] + 1
    clash = lambda f, g: (f["label"] == g["label"]) | ((f["line"] < g["beyond"]) & (g["line"] < f["beyond"]))
    return F.aggregate(F.array_sort(F.filter(finds, lambda f: ~single(f))), F.filter(finds, single), lambda kept, f: F.when(
        F.exists(kept, lambda g: clash(f, g)), kept).otherwise(F.concat(kept, F.array(f))))


def license_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per licence notice: document, number of its first line as ``paragraph``, family,
    probability, the share of a standard notice's words it holds, and its text."""
    model, least = train(ordinary_lines(paragraphs(docs, id_col, text_col)))
    # A few dozen notices, whatever the corpus.
    known = (notices(docs.sparkSession).groupBy("label").agg(F.collect_list(_grams(F.col("text"))).alias("templates"))
             .agg(F.array_sort(F.collect_list(F.struct("label", "templates"))).alias("known"))
             .select("known", F.array_distinct(F.flatten(F.flatten("known.templates"))).alias("terms")))
    # What a line or a run of lines holds, its paragraph holds too.
    marked = paragraphs(docs.where(F.lower(text_col).rlike(MARKS)), id_col, text_col)
    found = staged(_holding(marked.withColumn("text", F.array_join("lines", "\n")), known).select(
        F.monotonically_increasing_id().alias("key"), "id", "first", "lines"), "paragraphs-with-notices")
    likely = _scores(model, _holding(_runs(found), known)).where(F.col("best.probability") >= least)
    confirmed = likely.withColumn("overlap", F.get("shares", F.col("best.label") - 1)).where(F.col("overlap") >= OVERLAP)
    # Whole paragraphs come first, then what holds most of a notice in the fewest lines.
    find = F.struct((~F.col("whole")).alias("part"), (-F.col("overlap")).alias("lacking"), (F.col("beyond") - F.col("line")).alias("size"),
                    "line", "beyond", F.col("best.label").alias("label"), F.col("best.probability").alias("probability"), "overlap", "text")
    standing = (confirmed.groupBy("key").agg(F.collect_list(find).alias("finds")).join(found.select("key", "id"), "key")
                .select("id", F.explode(_apart(F.col("finds"))).alias("f")))
    names = F.array(*map(F.lit, FAMILIES))
    return standing.select(F.col("id").alias(id_col), F.col("f.line").alias("paragraph"), F.get(names, F.col("f.label")).alias("family"),
                           "f.probability", "f.overlap", "f.text")


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return license_notices(read_table(spark, sf_dir, "documents"))
