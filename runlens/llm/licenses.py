"""Finding licence notices in texts with an index of their rarest words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlens.functions.lineage import checkpointed

WORD = r"([^\x00-\x2F\x3A-\x60\x7B-\x7F]+)"

BASE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
"""Phrases whose every place counts, and their labels."""

NOTICES = {
    "mit-text": {
        "permission is hereby granted free of charge to any person obtaining a copy of this software": "hereby granted",
        "to deal in the software without restriction including without limitation the rights to use copy modify merge "
        "publish distribute sublicense and or sell copies of the software": "publish distribute sublicense",
        "the above copyright notice and this permission notice shall be included in all copies or substantial portions "
        "of the software": "or substantial portions",
        "including but not limited to the warranties of merchantability fitness for a particular purpose and "
        "noninfringement": "and noninfringement",
    },
    "bsd": {
        "redistribution and use in source and binary forms with or without modification are permitted":
            "source and binary forms",
        "redistributions of source code must retain the above copyright notice this list of conditions and the "
        "following disclaimer": "redistributions of source code",
        "redistributions in binary form must reproduce the above copyright notice this list of conditions and the "
        "following disclaimer in the documentation and or other materials provided with the distribution":
            "redistributions in binary form",
        "may be used to endorse or promote products derived from this software without specific prior written "
        "permission": "endorse or promote products",
    },
    "isc": {
        "permission to use copy modify and or distribute this software for any purpose": "copy modify and or distribute",
        "the software is provided as is and the author disclaims all warranties with regard to this software":
            "author disclaims all warranties",
    },
    "zlib": {
        "this software is provided as is without any express or implied warranty in no event will the authors be held "
        "liable for any damages arising from the use of this software": "without any express or implied warranty",
        "the origin of this software must not be misrepresented you must not claim that you wrote the original software":
            "must not be misrepresented",
        "altered source versions must be plainly marked as such and must not be misrepresented as being the original "
        "software": "plainly marked as such and must not be misrepresented",
    },
    "apache-2.0": {
        "licensed under the apache license version 2 0": "apache license version 2",
        "you may not use this file except in compliance with the license": "in compliance with the license",
        "unless required by applicable law or agreed to in writing software distributed under the license is "
        "distributed on an as is basis": "distributed under the license is distributed",
    },
    "gpl-2.0": {"gnu general public license version 2": "public license version 2"},
    "gpl-3.0": {"gnu general public license version 3": "public license version 3"},
    "gpl-notice": {
        "you can redistribute it and or modify it under the terms of the gnu general public license as published by the "
        "free software foundation": "terms of the gnu general public license",
        "you should have received a copy of the gnu general public license along with this program":
            "copy of the gnu general public license",
    },
    "lgpl": {"gnu lesser general public license": "lesser general public"},
    "agpl": {"gnu affero general public license": "affero general public"},
    "mpl": {"mozilla public license": "mozilla public license"},
    "unlicense": {
        "this is free and unencumbered software released into the public domain": "free and unencumbered",
        "anyone is free to copy modify publish use compile sell or distribute this software": "compile sell or distribute",
    },
    "cc-by": {"licensed under cc by 4 0": "cc by 4"},
    "cc-by-sa": {"licensed under cc by sa 4 0": "cc by sa 4"},
    "cc-by-nc": {"licensed under cc by nc 4 0": "cc by nc 4"},
    "cc-by-nc-sa": {"licensed under cc by nc sa 4 0": "cc by nc sa 4"},
    "cc": {"creative commons attribution": "creative commons"},
}
"""The clauses of each licence or notice, by label, and the part of each that must stand there word by word.

Any clause gives the label, so a licence without its title or opening is found too.
"""

RAREST = 6
"""Words by which a clause is looked up."""
LEAST_SHARE = 0.7
"""Part of a clause's looked-up words, weighted by rarity, that must stand in their places."""


def _templates() -> list[tuple[int, str, str, int, bool]]:
    """``(clause, label, word, position, mandatory)`` for all words of all clauses; base phrases are marked with =."""
    clauses = [("=" + label, phrase, phrase) for phrase, label in BASE_PHRASES.items()]
    clauses += [(label, *clause) for label, found in NOTICES.items() for clause in found.items()]
    rows = []
    for number, (label, clause, phrase) in enumerate(clauses):
        words, key = clause.split(), phrase.split()
        at = next(i for i in range(len(words)) if words[i : i + len(key)] == key)
        rows += [(number, label, word, i, at <= i < at + len(key)) for i, word in enumerate(words)]
    return rows


def scan_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Licence phrases and labels of each row of ``docs``.

    Texts are read as lower-case words of letters, digits and characters
    beyond ASCII.  ``n_base`` counts the places of the phrases in
    ``BASE_PHRASES``; ``first_word`` and ``last_word`` are the first and last
    of their starts, counted in words from 0.  ``labels`` adds those of the
    notices found.  ``score`` is the best share of a clause's words, weighted
    by rarity, found in their places; 0 without a label.  A null or blank text
    has no words and no labels.  Repeated rows are scanned each by itself.  A
    very long text is read whole by one task.

    Each text is read once, for the words that occur in a clause.  Their
    rarity (inverse document frequency over all rows, also those that can hold
    no notice) picks the words by which each clause is looked up.  A document's words meet the clauses
    that hold them, and those that agree on where the clause would start
    vote for that place.  Only a word's places cross the network.
    """
    spark = docs.sparkSession
    templates = spark.createDataFrame(_templates(), "clause int, label string, word string, at int, mandatory boolean")
    vocabulary = sorted({row[2] for row in _templates()})
    words = F.regexp_extract_all(F.lower(F.coalesce(F.col(text), F.lit(""))), F.lit(WORD), F.lit(1))
    known = F.filter(
        F.transform("_words", lambda w, i: F.when(w.isin(vocabulary), F.struct(w.alias("word"), i.alias("place")))),
        lambda hit: hit.isNotNull(),
    )
    anchors = F.exists("_present", lambda w: w.isin(sorted(_anchor_words())))
    read = checkpointed(
        docs.select(F.col(key).alias("_key"), words.alias("_words"))
        .withColumn("_present", F.array_intersect("_words", F.array(*map(F.lit, vocabulary))))
        .select(F.monotonically_increasing_id().alias("_row"), "_key", F.size("_words").cast("long").alias("n_words"),
                "_present", F.when(anchors, known).alias("_known"))
    )
    hits = read.where(F.col("_known").isNotNull()).select("_row", F.inline("_known"))
    found = _matches(hits, templates, read).groupBy("_row").agg(
        F.sum(F.col("base").cast("long")).alias("n_base"),
        F.min(F.when(F.col("base"), F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(F.col("base"), F.col("start"))).cast("long").alias("last_word"),
        _joined(F.when(F.col("base"), F.col("label"))).alias("base_labels"),
        _joined(F.col("label")).alias("labels"),
        F.max("share").alias("score"),
    )
    return read.drop("_known", "_present").join(found, "_row", "left").select(
        F.col("_key").alias(key), "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def _anchor_words() -> set[str]:
    """Words of which every key phrase has one; a text without any of them holds no notice."""
    return {"license", "granted", "public", "binary", "distribute", "unencumbered", "cc", "commons", "substantial",
            "noninfringement", "redistributions", "endorse", "disclaims", "implied", "misrepresented"}


def _joined(label: Column) -> Column:
    return F.array_join(F.array_sort(F.collect_set(label)), ",")


def _matches(hits: DataFrame, templates: DataFrame, rows: DataFrame) -> DataFrame:
    """``(_row, label, start, base, share)``: the places where a clause stands."""
    seen = rows.select(F.explode("_present").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("seen"))
    total = rows.agg(F.count(F.lit(1)).alias("total"))
    by_rarity = Window.partitionBy("clause").orderBy(F.desc("rarity"), "at")
    index = (
        templates.join(seen, "word", "left").join(F.broadcast(total))
        .withColumn("rarity", F.log((F.col("total") + 2) / (F.coalesce("seen", F.lit(0)) + 1)))
        .withColumn("looked_up", F.col("mandatory") | (F.row_number().over(by_rarity) <= RAREST))
        .where("looked_up")
        .withColumn("needed", F.sum(F.col("mandatory").cast("int")).over(Window.partitionBy("clause")))
        .withColumn("weight", F.sum("rarity").over(Window.partitionBy("clause")))
    )
    return (
        hits.join(F.broadcast(index), "word")
        .groupBy("_row", "clause", "label", (F.col("place") - F.col("at")).alias("start"))
        .agg(F.sum(F.col("mandatory").cast("int")).alias("present"), F.any_value("needed").alias("needed"),
             F.least(F.lit(1.0), F.sum("rarity") / F.any_value("weight")).alias("share"))
        .where((F.col("present") == F.col("needed")) & (F.col("share") >= LEAST_SHARE))
        .select("_row", F.ltrim(F.col("label"), F.lit("=")).alias("label"), "start",
                F.col("label").startswith("=").alias("base"), "share")
    )
