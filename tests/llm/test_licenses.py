from __future__ import annotations

import re

from pyspark.sql import functions as F

from sightline.llm import licenses

ORDINARY = [f"the {a} of a {b} is in the {c} today" for a in "river town forest school".split()
            for b in "green old small new".split() for c in "north south east".split()]


def test_notices_are_found_and_ordinary_text_stays_unknown(spark):
    notices = {1: "Released under the MIT License.", 2: "licensed under the Apache License, version 2.0",
               3: "This work is licensed under the GNU General Public License, version 3.", 4: "Licensed under CC BY-NC 4.0."}
    rows = [(100 + i, t + "\n" + t[::-1]) for i, t in enumerate(ORDINARY)]
    rows += [(i, ORDINARY[i] + "\n\n" + t + "\n" + ORDINARY[0]) for i, t in notices.items()]
    rows += [(50, None), (51, ""), (52, "She has a licence to drive a lorry in the town."), (1, "\n\n" + notices[1])]
    found = licenses.license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["family"], r["paragraph"]) for r in found) == [
        (1, "MIT", 2), (1, "MIT", 2), (2, "Apache", 2), (3, "GPL", 2), (4, "CC-BY-NC", 2)]


def test_notices_wrapped_over_lines_are_found(spark):
    gpl = ("# This program is free software: you can redistribute it and/or modify\n"
           "# it under the terms of the GNU General Public License as published by\n"
           "# the Free Software Foundation, either version 3 of the License, or\n# (at your option) any later version.")
    mit = (" * Permission is hereby granted, free of charge, to any person\n * obtaining a copy of this software and\n"
           " * associated documentation files (the \"Software\"), to deal")
    bsd = ("Redistribution and use in source and binary forms, with\nor without modification, are permitted provided\n"
           "that the following conditions are met:")
    other = "\n".join(ORDINARY[:9])
    texts = {1: f"{other}\n#\n{gpl}\n\n{other}", 2: f"/*\n{mit}\n */\n{other}", 3: bsd, 4: f"{other}\n{bsd}\n{other}",
             5: f"Released under the MIT License.\n{bsd}", 6: "Licensed under the GNU General Public License, version 2."}
    rows = [*texts.items(), *((100 + i, t + "\n" + t[::-1]) for i, t in enumerate(ORDINARY))]
    found = {(r["doc_id"], r["family"], r["paragraph"]): r["text"] for r in
             licenses.license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert sorted(found) == [(1, "GPL", 10), (2, "MIT", 1), (3, "BSD", 0), (4, "BSD", 9), (5, "BSD", 1), (5, "MIT", 0), (6, "GPL", 0)]
    assert found[1, "GPL", 10] == gpl and found[4, "BSD", 9] == bsd


def test_no_notice_is_confirmed_without_a_marked_word():
    for notice in (t for texts in licenses.NOTICES.values() for t in texts):
        held = [w for w in re.findall(r"[^\W_]+", notice.lower()) if not w.isdigit()]
        grams = {*held, *zip(held, held[1:])}
        marked = {w for w in held if re.search(licenses.MARKS, w)}
        left = [g for g in grams if not marked & ({g} if isinstance(g, str) else set(g))]
        assert len(left) < licenses.OVERLAP * len(grams), notice
        assert len(held) <= licenses.WRAPPED_LINES and re.search(licenses.LICENSING, " ".join(held) + notice.lower())


def test_every_ordinary_line_decides_the_least_probability(spark, monkeypatch):
    monkeypatch.setattr(licenses, "SAMPLE", 20)
    # Made-up lines; the last one reads like a notice.
    lines = [f"{t} {i}" for i in range(20) for t in ORDINARY] + ["released under the mit license by the town"]
    plain = spark.createDataFrame([(i, 0, t) for i, t in enumerate(lines)], "id long, line int, text string")
    model, least = licenses.train(plain)
    top = licenses._scores(model, plain).agg(F.max("best.probability")).first()[0]
    assert least == top > 0.5


def test_paragraphs_that_mention_licensing_are_no_ordinary_text(spark):
    kept = ["an accent", "ccs and acc", "the town", "xcc0"]
    texts = kept + ["A LICENCE", "licensed", "Copyrighted", "by CC BY", "CC0", "(cc)", "spdx", "hereby"]
    found = licenses.ordinary_lines(licenses.paragraphs(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "doc_id", "text"))
    assert sorted(r["text"] for r in found.collect()) == kept
