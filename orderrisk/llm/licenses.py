"""Licence notices in texts, by the Dice coefficient over word bigrams.

Every line and every paragraph of a text is normalised and compared with the
licence templates that its size allows: texts of a and b bigrams, repeats
included, reach a coefficient t only if neither has more than (2 - t) / t
times the other's. Counting words is enough to rule out most passages. The
templates are listed under every size that may match them, so a plain join on
the size finds them. All of it is DataFrame expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Usual notices of common licences.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
                   "except in compliance with the License."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("all-rights-reserved", "All rights reserved."),
]


def notices(spark: SparkSession) -> DataFrame:
    """(license, template) of the built-in notices."""
    rows = [F.struct(F.lit(name).alias("license"), F.lit(text).alias("template")) for name, text in NOTICES]
    return spark.range(1).select(F.inline(F.array(*rows)))


def _words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _size(words: Column) -> Column:
    """How many bigrams words have; a single word counts as one."""
    return F.when(F.size(words) == 1, 1).otherwise(F.size(words) - 1)


def _pairs(words: Column) -> Column:
    """Neighbouring words, joined."""
    pairs = F.zip_with(words, F.slice(words, 2, F.size(words)), lambda a, b: F.concat_ws(" ", a, b))
    return F.slice(pairs, 1, _size(words))


def _bigrams(pairs: Column) -> Column:
    """Pairs with their number among equal pairs, so that what two arrays share counts repeats."""
    return F.transform(pairs, lambda p, i: F.concat_ws(
        " ", p, F.size(F.filter(F.slice(pairs, 1, i + 1), lambda q: q == p))))


def find_licenses(docs: DataFrame, templates: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  likeness: float = 0.8, max_template_words: int = 2000) -> DataFrame:
    """(id, passage, license, score) for every line or paragraph of a text that
    is like a template: the best one, by Dice coefficient, then by name.

    ``templates`` has ``license`` and ``template``, a list that every task
    gets; templates of over ``max_template_words`` words raise an error.
    Paragraphs are parted by blank lines. Null and empty texts hold nothing,
    repeated rows are found as often as they come.
    """
    known = (templates.select("license", _words(F.col("template")).alias("words"))
             .select("license", "words", F.when(F.size("words") > max_template_words, F.raise_error(
                 F.lit("a licence template is too long"))).alias("checked"))
             .where((F.size("words") > 0) & F.col("checked").isNull())
             .select("license", _pairs(F.col("words")).alias("pairs"))
             .select("license", "pairs", _bigrams(F.col("pairs")).alias("known")).distinct())
    ratio = (2 - likeness) / likeness
    size = F.size("known")
    by_size = known.select("license", "known", F.explode(F.sequence(
        F.ceil(size / ratio - 1e-9).cast("int"), F.floor(size * ratio + 1e-9).cast("int"))).alias("size"))
    largest, listed = known.agg(F.max(size), F.array_distinct(F.flatten(F.collect_list("pairs")))).first()
    most = math.floor((largest or 0) * ratio + 1e-9)

    text = F.col(text_col)
    paragraphs = F.filter(F.split(text, r"\n\s*\n"), lambda p: F.contains(F.trim(p), F.lit("\n")))
    split = F.transform(F.concat(F.split(text, "\n"), paragraphs),
                        lambda p: F.struct(p.alias("passage"), _words(p).alias("words")))
    passages = (docs.where(text.isNotNull())
                .select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                        F.posexplode(split).alias("at", "found"))
                .where((F.size("found.words") > 0) & (_size(F.col("found.words")) <= most))
                # Nothing is like a template without a pair of neighbours from one.
                .where(F.arrays_overlap(_pairs(F.col("found.words")), F.array(*map(F.lit, listed)).cast("array<string>")))
                .select("row", "id", "at", "found.passage", _size(F.col("found.words")).alias("size"),
                        _pairs(F.col("found.words")).alias("pairs"))
                .withColumn("bigrams", _bigrams(F.col("pairs"))))
    common = F.size(F.array_intersect("bigrams", "known"))
    scored = (passages.join(F.broadcast(by_size), "size")
              .withColumn("score", 2 * common / (F.col("size") + F.size("known"))).where(F.col("score") >= likeness))
    best = F.min(F.struct((-F.col("score")).alias("negative"), "license", "passage"))
    return (scored.groupBy("row", "id", "at").agg(best.alias("best"))
            .select(F.col("id").alias(id_col), "best.passage", "best.license", (-F.col("best.negative")).alias("score")))
