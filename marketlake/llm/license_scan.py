"""Finding license notices by an exact set-similarity join of text blocks with templates.

A template is a set of words, and so is every block of a text that is as long as
the template.  A block matches if it contains enough of the template's words.
All words of the templates are numbered from rare to frequent over the whole
corpus, which gives three filters that lose nothing:

* prefix: a match leaves out only so many words, so it has one of the rarest few;
* length: a text with fewer of the template's words than a match needs has none;
* position: the last word that a match needs must lie within the block.

What is left is compared word by word.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.text import ascii_lower, bind, stored, text_of

# A word is a run of ASCII letters and digits and of all characters beyond ASCII.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# A block must have at least this share of a template's words.
CONTAINMENT = 0.8


@dataclass(frozen=True)
class Template:
    label: str
    text: str


PHRASES = (
    Template("gpl", "gnu general public license"),
    Template("apache", "apache license"),
    Template("cc-by", "cc by"),
    Template("mit", "mit license"),
)

# How the notices begin that these licenses ask for.
NOTICES = (
    Template("apache", "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License."),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    Template("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    Template("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    Template("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
)


def license_words(text: Column) -> Column:
    return F.array_remove(F.split(ascii_lower(text), BETWEEN), "")


def _ints(values: Sequence[int]) -> Column:
    return F.array(*map(F.lit, values)).cast("array<int>")


def find_blocks(
    docs: DataFrame, templates: Sequence[Template], key: str = "doc_id", text: str = "text", containment: float = CONTAINMENT
) -> DataFrame:
    """(doc_id, n_words, blocks): every block that has at least ``containment`` of a template's words.

    Blocks are (template, start, share, exact): the template's place in
    ``templates``, the block's first word from 0, the share of the template's
    words in it, and whether it is the template word for word.  A block begins
    with a word of its template; those that begin a little earlier have nothing
    more.  A text that is NULL or has no words has no blocks, and each row
    of ``docs`` is judged on its own.  ``templates`` is a short list.
    """
    spark = docs.sparkSession
    parts = spark.createDataFrame([(i, t.text) for i, t in enumerate(templates)], "i int, text string")
    of_template = {r.i: r.words for r in parts.select("i", license_words(F.col("text")).alias("words")).collect()}
    vocabulary = sorted({w for found in of_template.values() for w in found})
    if not vocabulary:
        raise ValueError("the templates have no words")

    def hit(word: Column, at: Column) -> Column:
        number = F.array_position(F.array(*map(F.lit, vocabulary)), word).cast("int") - 1
        return F.when(word.isin(vocabulary), F.struct(at.alias("at"), number.alias("word")))

    def counted(w: Column) -> Column:
        return F.struct(F.size(w).cast("long").alias("n_words"), F.filter(F.transform(w, hit), F.isnotnull).alias("hits"))

    texts = docs.select(F.col(key).alias("doc_id"), bind(license_words(text_of(text)), counted).alias("found"))
    # Written, as the words have to be counted in all texts before any is judged.
    hits = stored(texts.select("doc_id", "found.n_words", "found.hits"), "template-words")
    counts = {r.word: r.n for r in hits.select(F.explode("hits.word").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n")).collect()}
    rank = {w: i for i, w in enumerate(sorted(range(len(vocabulary)), key=lambda w: (counts.get(w, 0), w)))}
    by_word = _ints([rank[w] for w in range(len(vocabulary))])

    number = {w: rank[i] for i, w in enumerate(vocabulary)}
    starting: list[list[int]] = [[] for _ in vocabulary]
    rows = []
    for i, found in of_template.items():
        if not found:
            rows.append(F.struct(F.lit(0).alias("size"), F.lit(1).alias("need"), F.lit(0).alias("distinct"), _ints([]).alias("ranks"), _ints([]).alias("order")))
            continue
        order = [number[w] for w in found]
        ranks = sorted(set(order))
        need = max(1, ceil(containment * len(ranks) - 1e-9))
        for word in ranks[: len(ranks) - need + 1]:
            starting[word].append(i)
        rows.append(
            F.struct(
                F.lit(len(found)).alias("size"), F.lit(need).alias("need"), F.lit(len(ranks)).alias("distinct"), _ints(ranks).alias("ranks"), _ints(order).alias("order")
            )
        )
    known, prefixes = F.array(*rows), F.array(*map(_ints, starting))

    def candidates(ranked: Column) -> Column:
        """Templates of which the text has one of the rarest words."""
        return F.array_distinct(F.flatten(F.transform(F.array_distinct(ranked["word"]), lambda w: F.get(prefixes, w))))

    def of_candidate(ranked: Column, i: Column) -> Column:
        def matches(t: Column) -> Column:
            def blocks(own: Column) -> Column:
                def block(k: Column) -> Column:
                    start = F.get(own, k)["at"]
                    inside = F.filter(F.slice(own, k + 1, t["size"]), lambda h: h["at"] < start + t["size"])
                    return bind(
                        inside["word"],
                        lambda w: F.struct(
                            i.alias("template"), start.alias("start"), (F.size(F.array_distinct(w)) / t["distinct"]).alias("share"), (w == t["order"]).alias("exact")
                        ),
                    )

                starts = F.when(F.size(own) >= t["need"], F.sequence(F.lit(0), F.size(own) - t["need"])).otherwise(_ints([]))
                near = F.filter(starts, lambda k: F.get(own, k + t["need"] - 1)["at"] - F.get(own, k)["at"] < t["size"])
                return F.filter(F.transform(near, block), lambda b: b["share"] * t["distinct"] >= t["need"] - 1e-6)

            return bind(F.filter(ranked, lambda h: F.array_contains(t["ranks"], h["word"])), blocks)

        return bind(F.get(known, i), matches)

    ranked = F.transform("hits", lambda h: F.struct(h["at"].alias("at"), F.get(by_word, h["word"]).alias("word")))
    found = bind(ranked, lambda r: F.flatten(F.transform(candidates(r), lambda i: of_candidate(r, i))))
    return hits.select("doc_id", "n_words", found.alias("blocks"))


def scan_licenses(
    docs: DataFrame, phrases: Sequence[Template] = PHRASES, notices: Sequence[Template] = NOTICES, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The licenses that every text names or quotes.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` are about the
    places where a phrase stands word for word; ``labels`` adds those of all
    other blocks found, such as a phrase in another order or most of a notice.
    ``score`` is the greatest share of a template's words in any block, 0
    without one.  Labels are sorted and joined by commas.
    """
    blocks = find_blocks(docs, [*phrases, *notices], key, text)
    names = F.array(*(F.lit(t.label) for t in [*phrases, *notices]))

    def joined(found: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(found["template"], lambda t: F.get(names, t)))), ",")

    base = F.filter("blocks", lambda b: b["exact"] & (b["template"] < len(phrases)))
    return blocks.withColumn("base", base).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").cast("long").alias("first_word"),
        F.array_max("base.start").cast("long").alias("last_word"),
        joined(F.col("base")).alias("base_labels"),
        joined(F.col("blocks")).alias("labels"),
        F.coalesce(F.array_max("blocks.share"), F.lit(0.0)).alias("score"),
    )
