"""Licence statements, recognised by a trained classifier and confirmed by known wordings.

A logistic regression on word n-grams names the licence family of a statement or calls it
unknown.  It is fitted in the session from the wordings below and from ordinary text of the
corpus.  Everything is DataFrame and SQL functions, evaluated inside Spark's JVM.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.common import read_table
from foldwise.session import cut_lineage

#: Wordings by licence family: names as they are cited, and sentences of the notices.
WORDINGS = {
    "Apache": ["the Apache License, Version 2.0", "Apache License 2.0", "the Apache-2.0 license", "the Apache Software License"],
    "MIT": ["the MIT License", "an MIT-style license", "the MIT/X11 license",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "BSD": ["the BSD License", "the 3-clause BSD license", "the BSD 2-Clause License", "a BSD-style license",
            "Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "ISC": ["the ISC License", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "GPL": ["the GNU General Public License", "the GNU General Public License, version 3", "GNU GPL v2", "the GPL, version 2 or later", "GPL-3.0 license"],
    "LGPL": ["the GNU Lesser General Public License", "the GNU Library General Public License", "GNU LGPL v3", "LGPL-2.1 license"],
    "AGPL": ["the GNU Affero General Public License", "GNU AGPL v3", "AGPL-3.0 license"],
    "MPL": ["the Mozilla Public License, v. 2.0", "the MPL 2.0 license", "the Mozilla Public License"],
    "EPL": ["the Eclipse Public License", "the EPL 2.0 license"],
    "CC-BY": ["CC BY 4.0", "a Creative Commons Attribution 4.0 International License", "the CC-BY license"],
    "CC-BY-SA": ["CC BY-SA 4.0", "a Creative Commons Attribution-ShareAlike 4.0 License", "the CC-BY-SA license"],
    "CC-BY-NC": ["CC BY-NC 4.0", "a Creative Commons Attribution-NonCommercial 4.0 License", "CC BY-NC-SA 4.0", "CC BY-NC-ND 4.0"],
    "CC-BY-ND": ["CC BY-ND 4.0", "a Creative Commons Attribution-NoDerivatives 4.0 License"],
    "CC0": ["CC0 1.0", "the Creative Commons CC0 public domain dedication", "the Unlicense", "This work is dedicated to the public domain"],
    "reserved": ["All rights reserved", "may not be reproduced without written permission of the copyright holder"],
}
#: How names are cited.
OPENINGS = ["", "Licensed under", "Released under", "This work is licensed under", "Distributed under the terms of",
            "This file is available under", "This project uses", "The source code is under",
            "This is free software; you can redistribute it and/or modify it, as published by the Free Software Foundation, under the terms of", "Copyright the authors, licensed under", "SPDX-License-Identifier:"]
#: How the sentence may go on after a name.
CLOSINGS = ["", "; you may not use this file except in compliance with the License", ", not under other terms"]
#: What turns a citation into a statement about another licence, or none.
DENIALS = ["This project is not licensed under", "The code was never released under", "The library is not available under", "It is no longer distributed under",
           "This cannot be combined with code under", "The terms are incompatible with", "They differ from", "We do not use", "Unlike", "Instead of",
           "Nothing here is licensed under", "It is neither published nor licensed under", "This isn't licensed under", "Do not confuse this with"]
#: Statements with the same words that name no licence.
OTHERS = ["You need a driving license to rent a car", "His license was revoked", "The license fee rose again", "License plates are checked at the gate",
          "Licensed under an agreement with the publisher", "Released under pressure from the public", "This work is licensed under a commercial contract",
          "Distributed under the terms of the contract", "Copyright law differs between countries", "Copyright disputes are common",
          "The general public has no permission to enter", "Students of MIT need no license", "Permission is required to enter",
          "The hunting license is valid for a year", "A software license can be expensive", "See the license for details"]
#: Identifiers by licence family, as they stand in short tags.
TAGS = {"Apache": ["Apache-2.0"], "MIT": ["MIT"], "BSD": ["BSD-2-Clause", "BSD-3-Clause"], "ISC": ["ISC"],
        "GPL": ["GPL-2.0-only", "GPL-3.0-or-later"], "LGPL": ["LGPL-2.1-only", "LGPL-3.0-or-later"], "AGPL": ["AGPL-3.0-only", "AGPL-3.0-or-later"],
        "MPL": ["MPL-2.0"], "EPL": ["EPL-2.0"], "CC-BY": ["CC-BY-4.0"], "CC-BY-SA": ["CC-BY-SA-4.0"], "CC-BY-NC": ["CC-BY-NC-4.0", "CC-BY-NC-SA-4.0"],
        "CC-BY-ND": ["CC-BY-ND-4.0"], "CC0": ["CC0-1.0", "Unlicense"]}
#: What stands before an identifier.
TAG_OPENINGS = ["SPDX-License-Identifier:", "License:", "Licensed under"]
#: A statement holds one of these, in lower case; text without any states no licence.
KEYS = ["licen", "copyright", "public domain", "rights reserved", "gpl", "cc by", "cc-by", "cc0", "permission", "redistribution"]

#: Marks of comments at the start and end of lines.
COMMENT = r"(?m)^[ \t]*(?:/\*+|\*+/?|//+!?|#+|;+|--+|%+|<!--+|(?:rem|dnl)\b)[ \t]*|[ \t]*(?:\*+/|--+>|\r)[ \t]*$"
#: Words of the longest wording: lines are read together until they surely hold it, however it is wrapped.
LONGEST = max(len(w.split()) for known in WORDINGS.values() for w in known)

#: Buckets for hashed n-grams; ordinary documents and statements used for training, at most.
BUCKETS, BACKGROUND_TEXTS, BACKGROUND = 4096, 400, 4000
#: Share of the held-out statements with licence words, but without a licence, that may pass as known.
MISTAKES = 0.01
#: Share of a known wording's n-grams that a statement must have.
ALIKE = 0.8


def has_key(text: Column) -> Column:
    found = F.contains(text, F.lit(KEYS[0]))
    for key in KEYS[1:]:
        found = found | F.contains(text, F.lit(key))
    return found


def sentences(text: Column) -> Column:
    """Sentences in lower case, each with the line breaks inside it; an empty line ends one, comment marks are left out."""
    plain = F.regexp_replace(F.lower(text), COMMENT, "")
    return F.split(plain, r"\n\s*\n|\.\s+")


def wrapped_runs(lines: Column) -> Column:
    """Neighbouring lines joined: from each line on, two, three and more, until they cover ``LONGEST`` words."""
    spoken = F.filter(lines, lambda line: F.rlike(line, F.lit(r"[\p{L}\p{N}]")))

    def joined(run: Column, line: Column) -> Column:
        said = F.concat(run["said"], F.lit(" "), line)
        return F.when(run["n"] >= LONGEST, run).otherwise(F.struct(
            said.alias("said"), (run["n"] + F.size(F.split(F.trim(line), r"\s+"))).alias("n"), F.concat(run["runs"], F.array(said)).alias("runs")))

    def from_each(ls: Column) -> Column:
        return F.flatten(F.transform(ls, lambda line, i: F.aggregate(
            F.slice(ls, i + 2, F.lit(LONGEST)), F.struct(line.alias("said"), F.lit(0).alias("n"), F.array().cast("array<string>").alias("runs")),
            joined, lambda run: run["runs"])))
    return F.transform(F.array(spoken), from_each)[0]


def grams(statement: Column) -> Column:
    """Buckets of a statement's words and pairs of words, whatever stands between them."""
    words = F.array_remove(F.split(F.lower(statement), r"[^\p{L}\p{N}]+"), "")

    def both(w: Column) -> Column:
        pairs = F.zip_with(w, F.slice(w, F.lit(2), F.greatest(F.size(w), F.lit(1))), lambda a, b: F.concat(a, F.lit(" "), b))
        return F.array_distinct(F.transform(F.concat(w, F.array_compact(pairs)), lambda g: F.pmod(F.xxhash64(g), F.lit(BUCKETS)).cast("int")))
    return F.transform(F.array(words), both)[0]


def constant(value: list, kind: str) -> Column:
    """A nested Python list as a constant column; Spark folds it once per query."""
    return F.from_json(F.lit(json.dumps(value)), kind)


class LicenceModel:
    """Weights per bucket and family, the cut for the unknown class, and known wordings."""

    def __init__(self, families: Sequence[str], weights: list[list[float]], start: list[float], cut: float, known: list[list[list[int]]]):
        self.families, self.weights, self.start, self.cut, self.known = families, weights, start, cut, known

    def scores(self, found: Column) -> Column:
        """``(best, chance)``: the likeliest class of a statement's n-grams; class 0 is unknown."""
        weights = constant(self.weights, "array<array<double>>")
        sums = F.aggregate(found, constant(self.start, "array<double>"), lambda total, g: F.zip_with(total, F.get(weights, g), lambda a, b: a + b))
        return F.transform(F.array(sums), lambda s: F.struct(
            (F.array_position(s, F.array_max(s)) - 1).cast("int").alias("best"),
            (1 / F.aggregate(s, F.lit(0.0), lambda total, x: total + F.exp(x - F.array_max(s)))).alias("chance")))[0]

    def family(self, found: Column) -> Column:
        """The family of a statement, or ``unknown``."""
        known = constant(self.known, "array<array<array<int>>>")

        def confirmed(score: Column) -> Column:
            alike = F.exists(F.get(known, score["best"]), lambda k: F.size(F.array_intersect(k, found)) >= ALIKE * F.size(k))
            return F.when((score["best"] > 0) & (score["chance"] > self.cut) & alike,
                          F.get(constant(list(self.families), "array<string>"), score["best"])).otherwise("unknown")
        return F.transform(F.array(self.scores(found)), confirmed)[0]


def fit_licence_model(docs: DataFrame, text_col: str = "text") -> LicenceModel:
    """Fit the classifier on the wordings above and on a bounded sample of ordinary statements.

    A fifth of the statements that hold licence words but state no licence (``DENIALS`` of
    every name, and ``OTHERS``) is held out.  The chance above which a family counts is set so
    that at most ``MISTAKES`` of them pass.
    """
    spark, families = docs.sparkSession, ["unknown", *WORDINGS]
    cited = [(i, f"{o} {w}{c}".strip()) for i, f in enumerate(families) if i for w in WORDINGS[f] for o in OPENINGS for c in CLOSINGS]
    cited += [(families.index(f), f"{o} {t}") for f in TAGS for t in TAGS[f] for o in TAG_OPENINGS]
    plain_name = lambda t: re.sub("-[0-9].*", "", t)  # an identifier without its version
    cited += [(families.index(f), f"{o} {plain_name(t)} licensed") for f in TAGS for t in TAGS[f] for o in ("", "The code is", "This is", "All files are")]
    cited += [(0, f"{o} {w}") for f in TAGS for w in [*WORDINGS[f], *TAGS[f]] if len(w.split()) < 10 for o in DENIALS]
    cited += [(0, f"{o} {plain_name(t)} licensed") for f in TAGS for t in TAGS[f] for o in ("The code is not", "This isn't", "It was never")]
    cited += [(0, f"{o} {w}".strip()) for w in OTHERS for o in ("", "Therefore", "In most cases", "We know that", "It is said:")]
    given = spark.range(1).select(F.inline(constant([{"label": i, "said": s} for i, s in cited], "array<struct<label:int,said:string>>")))
    hashed = docs.where(F.col(text_col).isNotNull()).select(F.col(text_col).alias("text"), F.xxhash64(text_col).alias("h"))
    chosen = [r.h for r in hashed.select("h").distinct().orderBy("h").limit(BACKGROUND_TEXTS).collect()]
    texts = hashed.where(F.col("h").isin(chosen)).groupBy("h").agg(F.min("text").alias("text"))  # only the chosen texts are moved
    plain = texts.select(F.explode(F.transform(sentences(F.col("text")), lambda s: F.translate(s, "\n", " "))).alias("said")).where(~has_key(F.col("said"))).distinct()
    plain = plain.orderBy(F.xxhash64("said")).limit(BACKGROUND).select(F.lit(0).alias("label"), "said")
    rows = cut_lineage(given.union(plain).select("label", "said", grams(F.col("said")).alias("grams")).where(F.size("grams") > 0)
                       .withColumn("held", (F.col("label") == 0) & has_key(F.lower("said")) & (F.pmod(F.xxhash64("said"), F.lit(5)) == 0)).repartition(4))

    words = F.col("grams").cast("array<string>")
    train = rows.where("not held").withColumn("words", words)
    counted = CountVectorizer(inputCol="words", outputCol="features", vocabSize=BUCKETS, binary=True).fit(train)
    train = cut_lineage(counted.transform(train).select("label", "features"))
    fitted = LogisticRegression(family="multinomial", regParam=1e-4, maxIter=60).fit(train)
    by_bucket = dict(zip(map(int, counted.vocabulary), fitted.coefficientMatrix.toArray().T.round(4).tolist(), strict=True))
    weights = [by_bucket.get(i, [0.0] * len(families)) for i in range(BUCKETS)]

    known: list[list[list[int]]] = [[] for _ in families]
    short = {f: sorted({f"{o.rstrip(':').replace('-', ' ').split()[-1]} {plain_name(t)}" for t in TAGS.get(f, []) for o in TAG_OPENINGS}
                       | {f"{plain_name(t)} licensed" for t in TAGS.get(f, [])})
             for f in WORDINGS}  # an identifier with the last word before it, or with the word after it
    names = spark.range(1).select(F.inline(constant([{"label": i, "said": w} for i, f in enumerate(families) if i for w in WORDINGS[f] + short[f]],
                                                    "array<struct<label:int,said:string>>")))
    for label, found in names.select("label", grams(F.regexp_replace("said", "^(?:the|an?) ", ""))).collect():  # the constants above
        known[label].append(found)
    model = LicenceModel(families, weights, fitted.interceptVector.toArray().round(4).tolist(), 0.0, known)
    score = model.scores(F.col("grams"))
    wrong = rows.where("held").select(score.alias("s")).agg(
        F.percentile(F.when(F.col("s.best") > 0, F.col("s.chance")).otherwise(0.0), F.lit(1 - MISTAKES))).first()[0]
    model.cut = max(0.5, wrong or 0.0)
    return model


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", model: LicenceModel | None = None) -> DataFrame:
    """Which licences each text states.

    Returns per row of ``docs`` its id, ``licences`` (families found, sorted, comma-joined),
    ``n_statements`` (statements that name one of them) and ``n_unknown`` (statements that
    speak of licences or rights but name no known one).  A notice may be wrapped over any number
    of lines.  Null and empty texts state nothing; repeated rows are treated alike; an empty
    table gives an empty result; other columns are not used.
    Each text is read where it lies: nothing is shuffled.
    """
    model = model or fit_licence_model(docs, text_col)
    text = F.col(text_col)
    name = lambda s: F.transform(F.array(grams(s)), model.family)[0]
    known = lambda n: F.filter(n, lambda x: x != "unknown")

    def names(lines: Column) -> Column:
        """Families that single lines of a sentence name, and those that only lines together do."""
        runs = wrapped_runs(lines)
        wrapped = F.when(F.size(lines) > 1, F.transform(F.filter(F.array_distinct(runs), has_key), name)).otherwise(F.array().cast("array<string>"))
        single = F.transform(F.filter(lines, has_key), name)
        return F.transform(F.array(F.struct(single.alias("single"), F.array_distinct(known(wrapped)).alias("wrapped"))), lambda x: F.transform(
            F.array(F.array_except(x["wrapped"], x["single"])), lambda new: F.when(F.size(new) == 0, x["single"]).otherwise(
                F.concat(known(x["single"]), new)))[0])[0]
    told = F.filter(sentences(text), lambda s: has_key(F.translate(s, "\n", " ")))
    named = F.flatten(F.transform(told, lambda s: F.transform(F.array(F.split(s, "\n")), names)[0]))
    told = F.transform(F.array(F.coalesce(named, F.array().cast("array<string>"))), lambda n: F.struct(
        F.array_join(F.array_sort(F.array_distinct(known(n))), ",").alias("licences"), F.size(known(n)).cast("long").alias("n_statements"),
        (F.size(n) - F.size(known(n))).cast("long").alias("n_unknown")))[0]
    return docs.select(F.col(id_col), told.alias("told_")).select(id_col, "told_.licences", "told_.n_statements", "told_.n_unknown")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that the texts of the ``documents`` table state."""
    return scan_licences(read_table(spark, data_dir, "documents"))
