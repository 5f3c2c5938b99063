"""Licence notices against Dice coefficients of all passages and templates."""

from __future__ import annotations

import re
from collections import Counter

from orderrisk.llm.licenses import NOTICES, find_licenses, notices

TEXTS = [
    "Some text.\nReleased under the MIT License.\nMore text.",
    "licensed UNDER the apache license; version 2.0!",
    "Licensed under CC BY-NC 4.0.\n\nLicensed under CC BY 4.0.",
    "Copyright\nPermission is hereby granted, free of charge, to any person obtaining a copy\nof this software and "
    "associated documentation files (the \"Software\"), to deal\nin the Software without restriction.\n\nCode",
    "All rights reserved", "all rights", "the license", "", None, "\n \n\n", "word " * 30_000,
]


def bigrams(text):
    words = [w for w in re.split(r"[\W_]+", text.lower()) if w]
    return Counter(zip(words, words[1:])) or Counter(words)


def test_equals_all_comparisons(spark):
    want = set()
    for i, text in enumerate(TEXTS):
        passages = (text or "").split("\n") + [p for p in re.split(r"\n\s*\n", text or "") if "\n" in p.strip()]
        for passage in passages:
            a = bigrams(passage)
            scores = [(-2 * (a & b).total() / (a.total() + b.total()), name) for name, t in NOTICES for b in [bigrams(t)]]
            if a and -min(scores)[0] >= 0.8:
                want.add((i, passage, min(scores)[1], round(-min(scores)[0], 9)))
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, license string")
    got = find_licenses(rows, notices(spark)).collect()
    assert {(r.doc_id, r.passage, r.license, round(r.score, 9)) for r in got} == want and len(want) == 6
    assert find_licenses(rows.union(rows), notices(spark)).count() == 12
    assert find_licenses(rows.limit(0), notices(spark)).count() == 0
    assert find_licenses(rows, notices(spark).limit(0)).count() == 0
