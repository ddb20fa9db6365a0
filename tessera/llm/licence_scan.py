"""Licence scans: a trained paragraph classifier names the licence family of every notice.

Logistic regression on word n-grams tells notices of known families, other legal notices and ordinary
paragraphs apart.  A family is reported only if its probability reaches a limit calibrated on held-out
notices and the paragraph holds most of one of the family's templates; else the notice is "unknown".
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpointed

#: The notices by which licences are declared, by family.
TEMPLATES = {
    "Apache": ["Licensed under the Apache License, Version 2.0.",
               "you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"],
    "MIT": ["Released under the MIT License.", "This project is licensed under the terms of the MIT license.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction"],
    "BSD": ["Distributed under the BSD 3-Clause License.",
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"],
    "GPL": ["This work is licensed under the GNU General Public License, version 3.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"],
    "LGPL": ["Licensed under the GNU Lesser General Public License, version 2.1.",
             "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License"],
    "MPL": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "Licensed under the Mozilla Public License 2.0."],
    "CC BY": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC BY-SA": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC BY-NC": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC0": ["Released under CC0 1.0 Universal.", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."],
}
#: Legal notices of no known family.
OTHER_NOTICES = ["All rights reserved.", "Use of this material is subject to the licence terms of the publisher.",
                 "Licensed under the terms of the agreement between the parties.", "Copyright by the author. No part of this work may be reproduced without permission.",
                 "This software is proprietary and may not be copied or distributed.", "Licensed for personal use only."]
NONE, UNKNOWN = "none", "unknown"

#: Ordinary paragraphs that the classifier is trained on at most, picked by a hash.
MAX_PARAGRAPHS = 3_000
#: Share of a template's word pairs that a paragraph must hold to confirm its family.
CONFIRMED = 0.7
#: Hash buckets of n-grams.
BUCKETS = 1 << 14
#: Comment marks at either end of a line.
_MARKS = r"(?m)^[ \t]*(?:/\*+|\*+/?|//+|#+|;+|--+|<!--)(?=\s|$)[ \t]*|[ \t]*(?:\*/|-->)[ \t]*\r?$"
#: A line as long as wrapped ones are that ends within a sentence, and the break after it; the next line isn't blank.
_WRAPPED = r"(?m)^([^\n]{40,100}(?<![.!?:\s]))[ \t\r]*\n[ \t]*(?=\S)"


def with_grams(rows: DataFrame) -> DataFrame:
    """``rows`` with ``grams``: the words of ``paragraph`` in lower case, and its pairs of neighbouring words."""
    words = F.regexp_extract_all(F.lower("paragraph"), F.lit(r"[\p{L}\p{N}]+(?:[.-][\p{L}\p{N}]+)*"), F.lit(0))
    pairs = F.transform(F.slice("words", F.lit(2), F.size("words")), lambda w, i: F.concat_ws(" ", F.get(F.col("words"), i), w))
    # Exploded from an array of one, each is computed once a row; Spark would else repeat it wherever it is used.
    rows = rows.select("*", F.explode(F.array(words)).alias("words"))
    return rows.select("*", F.explode(F.array(F.concat("words", pairs))).alias("grams")).drop("words")


def paragraphs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """id, at, paragraph: the paragraphs of every text that hold more than white space, numbered with the blank ones.

    A paragraph is a line, or the lines over which a sentence is wrapped, without comment marks.
    """
    text = F.regexp_replace(F.regexp_replace(F.col(text_column).cast("string"), _MARKS, ""), _WRAPPED, "$1 ")
    return docs.select(F.col(id_column).alias("id"), F.posexplode(F.split(text, "\n")).alias("at", "paragraph")) \
        .filter(F.col("paragraph").rlike(r"\S"))


def train(ordinary: DataFrame) -> tuple[PipelineModel, list[str], float]:
    """The classifier, its classes in order, and the calibrated limit, from ordinary paragraphs.

    Notices are shown alone and inside ordinary text.  The limit is the probability that 95 of 100
    held-out notices of known families reach for their own one.
    """
    spark = ordinary.sparkSession
    classes = [NONE, UNKNOWN, *TEMPLATES]
    notices = [(classes.index(UNKNOWN), x) for x in OTHER_NOTICES] + [(classes.index(k), x) for k, v in TEMPLATES.items() for x in v]
    looks_legal = F.lower("paragraph").rlike(r"licen[sc]e|copyright|all rights reserved|redistribut")
    usual = checkpointed(ordinary.filter(~looks_legal).select("paragraph", F.xxhash64("paragraph").alias("hash")).orderBy("hash").limit(MAX_PARAGRAPHS).distinct())
    notice = F.array(*(F.struct(F.lit(k).alias("label"), F.lit(x).alias("notice")) for k, x in notices))
    around = F.array_join(F.slice(F.split("paragraph", r"\s+"), 1, 12), " ")
    inside = usual.orderBy("hash").limit(40).select(F.explode(notice).alias("n"), around.alias("around"), "hash").select(
        F.col("n.label").alias("label"), F.when(F.col("hash") % 2 == 0, F.concat_ws(" ", "around", "n.notice")).otherwise(F.concat_ws(" ", "n.notice", "around")).alias("paragraph"))
    alone = spark.createDataFrame([x for x in notices for _ in range(10)], "label int, paragraph string")
    rows = alone.unionByName(inside).unionByName(usual.select(F.lit(0).alias("label"), "paragraph"))
    rows = with_grams(rows)
    hashing = HashingTF(numFeatures=BUCKETS, binary=True, inputCol="grams", outputCol="features")
    rows = checkpointed(hashing.transform(rows).select("label", "features", (F.pmod(F.xxhash64("paragraph"), F.lit(4)) == 0).alias("held_out")).coalesce(4))
    regression = LogisticRegression(family="multinomial", maxIter=60, regParam=1e-3)
    tried = regression.fit(rows.filter("not held_out or label = 0")).transform(rows.filter("held_out and label > 1"))
    limit = tried.select(F.get(vector_to_array("probability"), F.col("label")).alias("p")).agg(F.percentile("p", F.lit(0.05))).first()[0]
    model = PipelineModel([hashing, regression.fit(rows)])
    return model, classes, min(0.9, limit if limit is not None else 0.5)


def scan(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """id, at, family, probability and paragraph of every paragraph that is a licence or other legal notice.

    A null or empty text has no paragraphs.  Every row is scanned on its own, repeated ones too.
    """
    found = paragraphs(docs, id_column, text_column)
    model, classes, limit = train(found.select("paragraph"))
    scored = model.transform(with_grams(found)).filter("prediction > 0")
    p = vector_to_array("probability")
    best = F.array_max(F.slice(p, 3, len(TEMPLATES)))
    family = F.get(F.array(*map(F.lit, classes)), F.array_position(p, best).cast("int") - 1)
    scored = scored.select("id", "at", "paragraph", "grams", best.alias("best"), (1 - F.get(p, F.lit(0))).alias("legal"), family.alias("family"))
    spark = docs.sparkSession
    texts = spark.createDataFrame([(k, x) for k, v in TEMPLATES.items() for x in v], "name string, paragraph string")
    grams_of: dict[str, list[list[str]]] = {}
    for row in with_grams(texts).collect():
        grams_of.setdefault(row.name, []).append(sorted(set(row.grams)))
    held = F.lit(0.0)
    for name, lists in grams_of.items():
        shares = [F.size(F.array_intersect("grams", F.lit(grams))) / len(grams) for grams in lists]
        held = F.when(F.col("family") == name, F.greatest(*shares)).otherwise(held)
    known = (F.col("best") >= limit) & (held >= CONFIRMED)
    return scored.select("id", "at", F.when(known, F.col("family")).otherwise(UNKNOWN).alias("family"),
                         F.when(known, F.col("best")).otherwise(F.col("legal")).alias("probability"), "paragraph")
