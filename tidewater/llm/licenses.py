"""Find license statements: exact phrases, and blocks that hold most words of a notice.

The notices are joined to the texts by an exact set-similarity join: words are
ordered from the rarest to the most frequent in the corpus, only the first few
of a notice can start a match, and length and position tell which candidates
can still reach the threshold before their words are compared.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.frames import documents
from tidewater.llm.line_dedup import folded

#: Phrases that name a license wherever their words stand side by side.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Usual wordings of license notices.  Of two that hold the same words, the one that says more wins.
NOTICES = {
    "agpl-3.0": "This work is licensed under the GNU Affero General Public License, version 3",
    "agpl-notice": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
    "apache-2.0": "Licensed under the Apache License, Version 2.0",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "cc-by-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "cc-by-nc-4.0": "Licensed under CC BY-NC 4.0",
    "cc-by-nc-4.0-notice": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    "cc-by-nc-nd-4.0": "Licensed under CC BY-NC-ND 4.0",
    "cc-by-nc-nd-4.0-notice": "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
    "cc-by-nc-sa-4.0": "Licensed under CC BY-NC-SA 4.0",
    "cc-by-nc-sa-4.0-notice": "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    "cc-by-nd-4.0-notice": "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License",
    "cc-by-sa-4.0-notice": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    "gpl-3.0": "This work is licensed under the GNU General Public License, version 3",
    "gpl-notice": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    "lgpl-3.0": "This work is licensed under the GNU Lesser General Public License, version 3",
    "lgpl-notice": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
    "mit-notice": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    "mit-release": "Released under the MIT License",
}
#: Words without which a text names another license or version, however much else it shares with the notice.
TELLING_WORDS = {
    "apache-2.0": "apache 2",
    "cc-by-4.0": "creative commons attribution 4",
    "cc-by-nc-4.0": "cc by nc 4",
    "gpl-3.0": "gnu general public 3",
    "gpl-notice": "gnu general public",
    "mit-release": "mit",
}
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def spaced(text: Column) -> Column:
    """The words of ``text`` in lower case with one blank between them."""
    return F.btrim(F.regexp_replace(folded(F.coalesce(text, F.lit(""))), BETWEEN_WORDS, " "))


def _words(notice: str) -> list[str]:
    return "".join(c if c.isalnum() else " " for c in notice.lower()).split()


def _blanks(text: Column) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "), F.lit("")))


def phrase_places(texts: DataFrame, phrases: dict[str, str]) -> DataFrame:
    """``texts`` (with ``spaced``) and ``n_words``, ``n_base``, ``first_word``, ``last_word``, ``base``.

    A text that holds a phrase is cut before each of its places; the blanks of
    the first and last piece tell which words these are.
    """
    cuts = {f"cut{k}": F.when(F.contains("padded", F.lit(f" {p} ")), F.split("padded", f"(?<= )(?={p} )")) for k, p in enumerate(phrases)}
    n_words = F.when(F.col("spaced") == "", 0).otherwise(_blanks(F.col("spaced")) + 1)
    nothing = F.lit(None).cast("long")  # least and greatest take two columns or more
    return (texts.withColumn("padded", F.concat(F.lit(" "), "spaced", F.lit(" ")))
            .withColumns({"n_words": n_words.cast("long"), **cuts})
            .withColumns({
                "n_base": sum((F.coalesce(F.size(F.col(c)) - 1, F.lit(0)) for c in cuts), F.lit(0)).cast("long"),
                "first_word": F.least(nothing, nothing, *[(_blanks(F.get(c, F.lit(0))) - 1).cast("long") for c in cuts]),
                "last_word": F.greatest(nothing, nothing, *[F.col("n_words") - _blanks(F.element_at(c, -1)) for c in cuts]),
                "base": F.array_compact(F.array(*[F.when(F.col(c).isNotNull(), F.lit(label)) for c, label in zip(cuts, phrases.values())]))})
            .drop("padded", *cuts))


def relatives(sets: dict[str, set[str]]) -> tuple[dict[str, set[str]], dict[str, list[set[str]]]]:
    """What tells notices apart where one holds all words of another.

    Returns the words that each notice adds to those that it holds, and for each
    notice what any larger one adds to it.
    """
    added, larger = {label: set() for label in sets}, {label: [] for label in sets}
    for a, own in sets.items():
        for b, other in sets.items():
            if own < other:
                added[b] |= other - own
                larger[a].append(other - own)
    return added, larger


def containing_blocks(texts: DataFrame, notices: dict[str, str], threshold: float, telling: dict[str, str]) -> DataFrame:
    """(key, version, notice, containment) of every notice with a block that holds ``threshold`` of its words.

    The block must also hold all ``telling`` words of the notice, and those that
    it adds to smaller notices; a block that holds what a larger notice adds
    speaks of that one.  ``texts`` has key, version and spaced.  A block is twice
    as many words as the longest notice has, and blocks overlap by half, so each
    passage of a notice's length lies whole in one.
    """
    sets = {label: set(_words(notice)) for label, notice in notices.items()}
    added, larger = relatives(sets)
    step = max(len(_words(notice)) for notice in notices.values())
    vocabulary = sorted(set().union(*sets.values()))
    words = texts.select("key", "version", F.split("spaced", " ").alias("words"))
    # One row for each word of the notices, so few come to the driver.
    counted = words.select(F.explode("words").alias("word")).where(F.col("word").isin(vocabulary)).groupBy("word").count()
    often = {r["word"]: r["count"] for r in counted.collect()}
    order = sorted(vocabulary, key=lambda w: (often.get(w, 0), w))
    starts = []
    for label, own in sets.items():
        ranked = [w for w in order if w in own]
        least = math.ceil(threshold * len(ranked) - 1e-9)
        starts += [(w, label, i, len(ranked), least, ranked) for i, w in enumerate(ranked[:len(ranked) - least + 1])]
    names = ("word", "notice", "at_notice", "n_notice", "least")
    rows = [F.struct(*[F.lit(v).alias(n) for n, v in zip(names, s)], F.array(*map(F.lit, s[-1])).alias("notice_words"),
                     F.array(*map(F.lit, sorted(added[s[1]].union(_words(telling.get(s[1], "")))))).cast("array<string>").alias("telling"),
                     F.array(*[F.array(*map(F.lit, sorted(more))) for more in larger[s[1]]]).cast("array<array<string>>").alias("larger")) for s in starts]
    # As many rows as the notices have rare words.
    prefixes = F.broadcast(texts.sparkSession.range(1).select(F.inline(F.array(*rows))))
    ordered = F.array(*map(F.lit, order))
    blocks = (
        words.where(F.arrays_overlap("words", F.array(*[F.lit(w) for w in sorted({s[0] for s in starts})])))
        .select("key", "version", F.explode(F.transform(
            F.sequence(F.lit(1), F.size("words"), F.lit(step)),
            lambda i: F.array_intersect(ordered, F.slice("words", i, F.lit(2 * step))))).alias("block"))
        .where(F.size("block") >= min(s[4] for s in starts)))
    placed = blocks.select("key", "version", "block", F.posexplode("block").alias("at_block", "word"))
    # What a pair can still share: the words before the first common one are not shared.
    reachable = F.least(F.col("n_notice") - F.col("at_notice"), F.size("block") - F.col("at_block")) + F.least("at_notice", "at_block")
    shared = F.size(F.array_intersect("block", "notice_words"))
    return (placed.join(prefixes, "word")
            .where((F.size("block") >= F.col("least")) & (reachable >= F.col("least")))
            .where((shared >= F.col("least")) & (F.size(F.array_except("telling", "block")) == 0))
            .where(~F.exists("larger", lambda more: F.size(F.array_except(more, F.col("block"))) == 0))
            .groupBy("key", "version", "notice").agg(F.max(shared / F.col("n_notice")).alias("containment")))


def find_licenses(docs: DataFrame, text: str = "text", key: str = "doc_id", phrases: dict[str, str] = PHRASES,
                  notices: dict[str, str] = NOTICES, threshold: float = 0.85, telling: dict[str, str] = TELLING_WORDS) -> DataFrame:
    """License labels of every row of ``docs``.

    Returns ``key``, ``n_words``, the places of the phrases (``n_base``,
    ``first_word``, ``last_word``), their labels ``base``, all ``labels`` and
    ``score``: 1 where a phrase stands, otherwise the largest share of a
    notice's words in one block, 0 without any.  ``telling`` has the words,
    all from the notice, that a block can't lack.  A null text has no words.
    Repeated rows each get their row; other columns are left out.
    """
    texts = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("version"), spaced(F.col(text)).alias("spaced"))
    found = (containing_blocks(texts, notices, threshold, telling).groupBy("key", "version")
             .agg(F.collect_set("notice").alias("notices"), F.max("containment").alias("containment"))
             .withColumnsRenamed({"key": "k", "version": "v"}))
    base = phrase_places(texts, phrases).drop("spaced")
    joined = base.join(found, F.col("key").eqNullSafe(F.col("k")) & (F.col("version") == F.col("v")), "left")
    return joined.select(
        F.col("key").alias(key), "n_words", "n_base", "first_word", "last_word", F.array_sort(F.array_distinct("base")).alias("base"),
        F.array_sort(F.array_union("base", F.coalesce("notices", F.array().cast("array<string>")))).alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"))


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License labels and phrase places of all documents."""
    found = find_licenses(documents(spark, tables_dir))
    return found.select("doc_id", "n_words", "n_base", "first_word", "last_word",
                        F.array_join("base", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score")
