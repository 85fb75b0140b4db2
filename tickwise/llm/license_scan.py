"""Licence notices in whole texts: a trained paragraph classifier, confirmed by comparison with templates.

A paragraph is a line, or several that were wrapped: a line of ``WRAPPED`` characters belongs
with the next one. Of several lines, each and all together are judged, as a notice may be one of
them. A multinomial logistic regression over a paragraph's hashed words and word pairs
gives a licence family or ``none``. It is trained on the templates below, with words left out of them
at random, against lines of the scanned documents that share little with any template.

A prediction stands if the paragraph holds enough of the word pairs of one of the
family's templates. Otherwise the paragraph is a notice of an ``unknown`` licence if
it holds at least ``RELATED`` percent of any template's pairs, and none if not. How sure the classifier must
be is set from all scanned lines: at most one in ``FALSE_ALARMS`` of them may pass without being like a template.

Null and empty texts have no notices. Rows that share a document key are scanned
apart. An empty table gives no rows.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.shared import written

NONE, UNKNOWN = "none", "unknown"
#: Usual wording of licence notices by family.
TEMPLATES = [
    ("apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License."),
    ("mit", "Released under the MIT License."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation."),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met."),
    ("bsd", "Released under the BSD License."),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("cc-by", "Licensed under CC BY 4.0."),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0."),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0."),
    ("cc0", "This work has been dedicated to the public domain under CC0 1.0 Universal."),
    ("all-rights-reserved", "All rights reserved."),
    ("all-rights-reserved", "No part of this publication may be reproduced without the prior written permission of the publisher. All rights reserved."),
]
FEATURES = 1 << 14
VARIANTS = 30
#: Paragraphs of the scanned documents that training takes at most.
PARAGRAPHS = 4000
FALSE_ALARMS = 1000
#: Percent of a template's word pairs that confirm it.
CONFIRM = 60
RELATED = 10
#: Lengths of a line that was wrapped.
WRAPPED = "50,100"
#: Stands for a line end within a paragraph.
WRAP = "\x01"
SURE = 0.5


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _pairs(words: Column) -> Column:
    return F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat_ws(" ", a, b))


def _featured(df: DataFrame) -> DataFrame:
    """Adds ``pairs`` and ``features`` to rows with ``words``."""
    paired = df.withColumn("pairs", _pairs(F.col("words"))).withColumn("grams", F.concat("words", "pairs"))
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="grams", outputCol="features").transform(paired).drop("grams")


def _template_pairs(spark) -> list[tuple[str, list[str]]]:
    rows = spark.createDataFrame(TEMPLATES, "family string, text string").select("family", F.array_distinct(_pairs(_words(F.col("text")))).alias("pairs"))
    return [(r.family, r.pairs) for r in rows.collect()]


def _overlap(pairs: Column, templates: list[tuple[str, list[str]]]) -> Column:
    """The largest share, in percent, of a template's word pairs that the paragraph holds."""
    shares = [100 * F.size(F.array_intersect(pairs, F.lit(own))) / len(own) for _, own in templates]
    return F.greatest(*shares, F.lit(0.0))


def train(df: DataFrame, text: str = "text") -> LogisticRegressionModel:
    """The classifier; its classes are ``none`` and the families in order."""
    spark = df.sparkSession
    families = sorted({family for family, _ in TEMPLATES})
    templates = _template_pairs(spark)
    notices = spark.createDataFrame([(families.index(f) + 1.0, t) for f, t in TEMPLATES], "label double, text string")
    notices = notices.select("label", _words(F.col("text")).alias("all"), F.explode(F.sequence(F.lit(0), F.lit(VARIANTS - 1))).alias("variant"))
    kept = F.filter("all", lambda w, i: (F.col("variant") == 0) | (F.pmod(F.xxhash64(w, i, F.col("variant")), F.lit(8)) > 0))
    picked = df.where(F.length(text) > 0).orderBy(F.xxhash64(text)).limit(PARAGRAPHS)
    lines = picked.select(F.explode(F.split(text, "\n")).alias("line")).orderBy(F.xxhash64("line")).limit(PARAGRAPHS).select(_words(F.col("line")).alias("words"))
    other = lines.where(_overlap(_pairs(F.col("words")), templates) < CONFIRM / 2).select(F.lit(0.0).alias("label"), "words")
    rows = _featured(notices.select("label", kept.alias("words")).unionByName(other)).select("label", "features").repartition(4).cache()
    model = LogisticRegression(maxIter=40, regParam=1e-3, family="multinomial").fit(rows)
    rows.unpersist()
    return model


def _candidates(df: DataFrame, model: LogisticRegressionModel, templates: list[tuple[str, list[str]]], doc_id: str, text: str) -> DataFrame:
    """(doc_id, found) of each text: the paragraphs that are likelier a notice than not, written to the shared folder."""
    families = [NONE, *sorted({family for family, _ in TEMPLATES})]
    joined = F.regexp_replace(F.coalesce(F.col(text), F.lit("")), rf"(?md)^([^\n]{{{WRAPPED}}})\n(?=[^\n])", f"$1{WRAP}")
    numbered = df.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"), joined.alias("text"))
    paragraphs = numbered.select("row", "doc_id", F.posexplode(F.split("text", "\n")).alias("paragraph", "whole"))
    lines = F.split("whole", WRAP)
    # Part 0 is the whole paragraph, the others are its lines.
    rows = paragraphs.select("row", "doc_id", "paragraph", F.posexplode(F.when(F.size(lines) > 1, F.concat(F.array("whole"), lines)).otherwise(lines)).alias("part", "line"))
    scored = model.transform(_featured(rows.withColumn("words", _words(F.col("line"))).drop("line")))
    scored = scored.select("row", "doc_id", "paragraph", "part", "pairs", vector_to_array("probability").alias("p"))
    sure = F.slice("p", 2, len(families) - 1)
    chance = 1 - F.col("p")[0]
    family = F.element_at(F.lit(families), (F.array_position(sure, F.array_max(sure)) + 1).cast("int"))
    overlap = F.lit(0.0)
    for name in families[1:]:
        overlap = F.when(F.col("family") == name, _overlap(F.col("pairs"), [x for x in templates if x[0] == name])).otherwise(overlap)
    judged = scored.withColumn("family", F.when(chance >= SURE, family)).withColumn("overlap", F.when(chance >= SURE, overlap))
    related = F.when(chance >= SURE, _overlap(F.col("pairs"), templates) >= RELATED)
    notice = F.when(chance >= SURE, F.struct("paragraph", "part", F.when(F.col("overlap") >= CONFIRM, F.col("family")).otherwise(UNKNOWN).alias("family"), chance.alias("score"), "overlap", related.alias("related")))
    found = judged.select("row", "doc_id", notice.alias("notice")).groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.array_sort(F.collect_list("notice")).alias("found"))
    return written(found.drop("row"), "licence-candidates")


def scan(df: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, families, notices) of each text; a notice is (paragraph, family, score, overlap)."""
    model = train(df, text)
    found = _candidates(df, model, _template_pairs(df.sparkSession), doc_id, text)
    n_lines = df.agg(F.sum(F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1)).first()[0] or 0
    alarms = found.select(F.inline("found")).where("NOT related")
    n, allowed = alarms.count(), n_lines // FALSE_ALARMS
    least = alarms.agg(F.percentile_approx("score", 1 - allowed / n, 100_000)).first()[0] if n > allowed else SURE
    likely = found.select("doc_id", F.filter("found", lambda x: x["related"] & (x["score"] >= least)).alias("n"))
    confirmed = lambda x: x["family"] != UNKNOWN
    within = lambda x, y: (x["paragraph"] == y["paragraph"]) & (x["part"] != y["part"])

    def stands(x: Column) -> Column:
        """Of a notice in a wrapped paragraph and in one of its lines, the confirmed one counts, or else the line's."""
        better = lambda y: within(x, y) & F.when(x["part"] == 0, confirmed(y) | ~confirmed(x)).otherwise((y["part"] == 0) & confirmed(y) & ~confirmed(x))
        return ~F.exists("n", better)

    notices = F.transform(F.filter("n", stands), lambda x: F.struct(x["paragraph"].alias("paragraph"), x["family"].alias("family"), x["score"].alias("score"), x["overlap"].alias("overlap")))
    return likely.select("doc_id", notices.alias("notices")).select("doc_id", F.array_sort(F.array_distinct("notices.family")).alias("families"), "notices")
