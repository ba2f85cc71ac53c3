"""Licence notices in text: a trained paragraph classifier, confirmed by templates.

A logistic regression over hashed one- and two-word sequences tells licence
families from ordinary text.  It learns from the notices below, whole and in
pieces, against a bounded sample of the corpus itself.  How sure it has to be
is set on the scores of the whole corpus, so that almost no ordinary sentence
passes; what reads like a notice doesn't count as ordinary.  A prediction
counts only if the sentence also shares most of its word pairs with a notice of
the predicted family, one of which no other family has.  So a licence that is
not listed here stays unnamed.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.frames import let, written

#: Common short notices of each licence family.
NOTICES = {
    "apache": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "SPDX-License-Identifier: Apache-2.0",
        "This project is released under the Apache License 2.0.",
    ),
    "mit": (
        "Released under the MIT License.",
        "This software is licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files.",
        "SPDX-License-Identifier: MIT",
    ),
    "gpl": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License.",
        "Licensed under the GNU GPL version 2 or later.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ),
    "lgpl": (
        "This library is licensed under the GNU Lesser General Public License, version 3.",
        "You can redistribute it under the terms of the GNU Lesser General Public License.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License.",
        "SPDX-License-Identifier: LGPL-2.1-or-later",
    ),
    "bsd": (
        "Released under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
        "SPDX-License-Identifier: BSD-3-Clause",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License, version 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "cc-by": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "cc-by-sa": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "cc-by-nc": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "public-domain": (
        "This work is dedicated to the public domain under CC0 1.0 Universal.",
        "This is free and unencumbered software released into the public domain.",
    ),
}
FAMILIES = ("none", *NOTICES)

#: Documents whose sentences stand for ordinary text in training; chosen by hash, so the choice follows no order.
SAMPLE_DOCUMENTS = 300
FEATURES = 1 << 13
MIN_OVERLAP = 0.6
#: The least probability that a family needs to be believed, however low ordinary sentences score.
MIN_PROBABILITY = 0.5


#: Comment marks at the start of a line.
COMMENT = r"(?m)^[ \t]*(?:/\*+|\*+/?|//+|#+|;+|--+|<!--)[ \t]*"
#: Line breaks within a sentence: the next line goes on in lower case, or a name of capitalised words goes on.
WRAP = r"\n(?:(?=[a-z(])(?<=[^\s.!?:][ \t]{0,8}\n)|(?=[A-Z][a-z])(?<=\b[A-Z][a-z]{1,20}\n))"


def _sentences(text: Column) -> Column:
    """Sentences and unwrapped lines without comment marks; those that have no letter are left out."""
    unwrapped = F.regexp_replace(F.regexp_replace(F.coalesce(text, F.lit("")), COMMENT, ""), WRAP, " ")
    return F.filter(F.split(unwrapped, r"\n+|(?<=[.!?])[ \t]+(?=[A-Z])"), lambda s: s.rlike("[A-Za-z]"))


def _words(sentence: Column) -> Column:
    return F.array_remove(F.split(F.lower(sentence), r"[^a-z0-9]+"), "")


def _pairs(words: Column) -> Column:
    return let(words, lambda w: F.array_distinct(F.transform(F.slice(w, 1, F.greatest(F.size(w) - 1, F.lit(0))), lambda x, i: F.concat_ws(" ", x, w[i + 1]))))


def _featured(df: DataFrame) -> DataFrame:
    """Add ``terms``: the words of ``sentence`` and their pairs."""
    return df.withColumn("words", _words(F.col("sentence"))).withColumn("terms", F.concat("words", _pairs(F.col("words"))))


def _notice_pairs(family: str) -> list[list[str]]:
    """The distinct word pairs of each notice of ``family``."""
    words = ["".join(c if c.isalnum() else " " for c in notice.lower()).split() for notice in NOTICES[family]]
    return [list(dict.fromkeys(f"{a} {b}" for a, b in zip(w, w[1:]))) for w in words]


def _overlap(family: str) -> Column:
    """Largest share of word pairs that the sentence has in common with a notice of ``family``."""
    listed = lambda pairs: F.array(*map(F.lit, pairs))
    share = lambda p, pairs: F.size(F.array_intersect(p, listed(pairs))) / F.greatest(F.least(F.size(p), F.lit(len(pairs))), F.lit(3))
    return let(_pairs(F.col("words")), lambda p: F.array_max(F.array(*[share(p, pairs) for pairs in _notice_pairs(family)])))


def _told_apart(family: str) -> Column:
    """Whether the sentence has a word pair that only notices of ``family`` have."""
    others = {pair for f in NOTICES if f != family for pairs in _notice_pairs(f) for pair in pairs}
    own = sorted({pair for pairs in _notice_pairs(family) for pair in pairs} - others)
    return F.arrays_overlap(_pairs(F.col("words")), F.array(*map(F.lit, own)))


def _like_notice() -> Column:
    """Whether the sentence speaks of licences or shares most of its word pairs with any notice."""
    return F.lower("sentence").rlike("licen[sc]e|spdx|public domain") | (F.greatest(*map(_overlap, NOTICES)) >= MIN_OVERLAP)


def train(spark: SparkSession, docs: DataFrame, text: str = "text") -> PipelineModel:
    """The classifier of sentences with ``terms``."""
    notices = [(FAMILIES.index(f), n) for f, each in NOTICES.items() for n in each]
    # Pieces of notices teach the model to know them by any part; whole notices weigh more.
    pieces = [(f, " ".join(w[i : i + 6])) for f, n in notices for w in [n.split()] for i in range(0, max(1, len(w) - 5), 2)]
    known = spark.createDataFrame([(f, s, 1.0) for f, s in pieces] + [(f, s, 5.0) for f, s in notices], "label int, sentence string, weight double")
    # Only hashes are sorted; the texts of the lowest ones stay where they are.
    hashed = docs.select(F.xxhash64(text).alias("h"), F.col(text).alias("text"))
    last = hashed.select("h").distinct().orderBy("h").limit(SAMPLE_DOCUMENTS).agg(F.max("h")).first()[0]
    sample = hashed.where(F.col("h") <= F.lit(last))
    other = sample.select("h", F.explode(_sentences(F.col("text"))).alias("sentence"))
    other = written(_featured(other.distinct()).where(~_like_notice()), "license-sample")
    learn = other.select(F.lit(0).alias("label"), "terms", F.lit(0.2).alias("weight"))
    hashing = HashingTF(inputCol="terms", outputCol="features", numFeatures=FEATURES, binary=True)
    regression = LogisticRegression(weightCol="weight", regParam=1e-3, maxIter=60, family="multinomial")
    rows = _featured(known).select("label", "terms", "weight").unionByName(learn).coalesce(1)
    return PipelineModel([hashing, regression.fit(hashing.transform(rows))])


def find_licenses(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per licence sentence: the document's id, ``sentence_no``, ``family``, ``probability``, ``overlap`` and ``sentence``.

    Sentences count from 0 within their document; one that is wrapped over
    several lines counts once.  A sentence without a known family gives no row,
    and neither does a null text.  Rows with a repeated id each give their own.
    """
    model = train(docs.sparkSession, docs, text)
    each = docs.select(F.col(id).alias("doc"), F.posexplode(_sentences(F.col(text))).alias("sentence_no", "sentence"))
    scored = model.transform(_featured(each)).withColumn("p", vector_to_array("probability"))
    family = F.element_at(F.array(*map(F.lit, FAMILIES)), F.col("prediction").cast("int") + 1)
    scored = scored.withColumn("family", family).withColumn("score", F.array_max(F.slice("p", 2, len(NOTICES))))
    overlap = F.coalesce(*[F.when((F.col("family") == f) & _told_apart(f), _overlap(f)) for f in NOTICES])
    hit = F.struct("doc", "sentence_no", "family", F.array_max("p").alias("probability"), overlap.alias("overlap"), "sentence")
    # Lower scores can't raise the limit above its least value, so their sentences needn't be held against the notices.
    possible = F.col("score") >= MIN_PROBABILITY
    ordinary = F.when(possible, ~_like_notice()).otherwise(True)
    judged = scored.select("score", ordinary.alias("ordinary"), F.when(possible & (F.col("prediction") > 0), hit).alias("hit"))
    judged = written(judged, "license-scores")
    certain = judged.where("ordinary").agg(F.percentile_approx("score", 0.999, 100_000)).first()[0]
    sure = judged.where((F.col("score") >= max(MIN_PROBABILITY, certain or 0.0)) & (F.col("hit.overlap") >= MIN_OVERLAP))
    return sure.select("hit.*").withColumnRenamed("doc", id)
