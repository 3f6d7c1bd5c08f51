"""Finds licence notices with an exact set-similarity join of text blocks and notice templates.

The words of the templates are ordered by how many documents hold them, rarest first.
A block can only hold the needed share of a template if it holds one of the template's
rarest words (its prefix); blocks and templates are joined on those alone. Too few
template words in the block (length filter), or too few after the shared one
(positional filter), rule a pair out before the words are compared in full.

A block is a line, or a paragraph of several lines. Running text holds any common words
sooner or later, so the template's words must stand close together: a block is compared
window by window, and the windows, ``WINDOW`` times as many words as the template has,
overlap by half. Short names of licences are looked for as phrases besides. Everything
runs as Spark expressions. A null, empty or wordless text has no label and the score 0.
Each row gets the labels of its own text, also where rows repeat a ``doc_id`` or have none.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.llm.texts import documents_of

# Names of licences and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Opening words of common notices and their labels.
TEMPLATES = (
    ("apache", "licensed under the apache license version 2 0 you may not use this file except in compliance with the license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files to deal in the software without restriction"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0"),
)
THRESHOLD = 0.8
# Words of a window, as a multiple of the template's.
WINDOW = 6

SEPARATOR = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"


def words_of(text: Column) -> Column:
    """Words in lower case; may begin or end with an empty one."""
    return F.split(F.lower(text), f"{SEPARATOR}+")


def digest_of(text: Column) -> Column:
    """Tells texts apart where rows repeat an id or have none."""
    return F.md5(text.cast("binary"))


def count_words(text: Column) -> Column:
    """Number of words: the parts between separators, without an empty first and last one."""
    parts = F.split(text, f"{SEPARATOR}+")
    empty = (parts[0] == "").cast("long") + (F.element_at(parts, -1) == "").cast("long")
    return F.greatest(F.size(parts) - empty, F.lit(0).cast("long"))


def phrase_pattern(phrases) -> str:
    inner = "|".join(f"{SEPARATOR}+".join(p.split()) for p in phrases)
    return f"(?i)(?<!{WORD})(?:{inner})(?!{WORD})"


def find_phrases(documents: DataFrame, phrases: dict[str, str] = PHRASES) -> DataFrame:
    """Per document: words, places of the phrases, the first and last of them, and the labels.

    Words of phrases must differ enough that places don't overlap, as those of licence names do.
    """
    text, every = F.coalesce("text", F.lit("")), phrase_pattern(phrases)
    # Only texts with the longest word of a phrase are searched for phrases.
    lower, telling = F.lower(text), sorted({max(p.split(), key=len) for p in phrases})
    likely = reduce(or_, (F.contains(lower, F.lit(word)) for word in telling))
    found = F.when(likely, F.regexp_extract_all(text, F.lit(every), F.lit(0))).otherwise(F.array().cast("array<string>"))
    rows = documents.select("doc_id", text.alias("text"), found.alias("found"))
    some, pieces = F.size("found") > 0, F.split("text", every, -1)
    names = F.array_join("found", "\n")
    labels = [F.when(names.rlike(phrase_pattern([phrase])), label) for phrase, label in phrases.items()]
    last = F.element_at("found", -1)
    return rows.select(
        "doc_id",
        digest_of(F.col("text")).alias("digest"),
        count_words(F.col("text")).alias("n_words"),
        F.size("found").cast("long").alias("n_base"),
        F.when(some, count_words(pieces[0])).alias("first_word"),
        F.when(some, count_words(F.col("text")) - count_words(F.element_at(pieces, -1)) - count_words(last)).alias("last_word"),
        F.when(some, F.array_sort(F.array_distinct(F.array_compact(F.array(*labels))))).otherwise(F.array().cast("array<string>")).alias("base_labels"),
    )


def most_shared(template: Column, block: Column, size: Column) -> Column:
    """The most words of ``template`` that any ``size`` words in a row of the block hold; windows step by half of that."""
    shared = lambda words: lambda first: F.size(F.array_intersect(template, F.slice(words, first, size)))
    windows = lambda words: F.sequence(F.lit(1), F.size(words), (size / 2).cast("int"))
    # As the argument of a function, the block is cut into words once and not for every window.
    return F.transform(F.array(words_of(block)), lambda words: F.array_max(F.transform(windows(words), shared(words))))[0]


def find_notices(
    documents: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES, threshold: float = THRESHOLD
) -> DataFrame:
    """Per document with a notice: ``notice_labels`` and ``containment``, the largest share of a template in a window.

    ``doc_id`` and ``digest``, that of the text, name the document.
    """
    spark = documents.sparkSession
    vocabulary = sorted({word for _, text in templates for word in text.split()})
    held = F.array_intersect(F.array(*map(F.lit, vocabulary)), words_of(F.col("text")))
    # One row per template word, so this stays as small as the templates.
    frequency = {r.word: r["count"] for r in documents.select(F.explode(held).alias("word")).groupBy("word").count().collect()}
    ordered = sorted(vocabulary, key=lambda word: (frequency.get(word, 0), word))
    prefixes, chosen = [], []
    for label, text in templates:
        words = sorted(set(text.split()), key=ordered.index)
        needed = math.ceil(threshold * len(words) - 1e-9)
        chosen.append(words[: len(words) - needed + 1])
        for place, word in enumerate(chosen[-1]):
            struct = {"label": label, "word": word, "after": len(words) - place, "needed": needed, "window": WINDOW * len(text.split())}
            columns = [F.lit(v).alias(k) for k, v in struct.items()]
            prefixes.append(F.struct(*columns, F.array(*map(F.lit, words)).alias("template")))
    prefix = spark.range(1).select(F.inline(F.array(*prefixes)))

    # Only documents with a word of a prefix are cut into blocks.
    first_words = sorted({p for words in chosen for p in words})
    likely = documents.where(F.arrays_overlap(F.array(*map(F.lit, first_words)), words_of(F.col("text"))))
    lines = F.split("text", "\n")
    paragraphs = F.filter(F.split("text", r"\n[ \t\r]*\n"), lambda p: p.contains("\n"))
    blocks = likely.select("doc_id", digest_of(F.col("text")).alias("digest"), F.explode(F.concat(lines, paragraphs)).alias("block"))
    # The block's template words, rarest first.
    held = F.array_intersect(F.array(*map(F.lit, ordered)), words_of(F.col("block")))
    least = min((math.ceil(threshold * len(set(t.split())) - 1e-9) for _, t in templates), default=0)
    blocks = blocks.select("doc_id", "digest", "block", held.alias("held")).where(F.size("held") >= least)
    tokens = blocks.select("doc_id", "digest", "block", "held", F.posexplode("held").alias("place", "word"))
    pairs = tokens.join(F.broadcast(prefix), "word").where(
        (F.size("held") >= F.col("needed"))
        & (F.least(F.size("held") - F.col("place"), F.col("after")) >= F.col("needed") - (F.size("template") - F.col("after")))
    )
    both = F.array_intersect("template", "held")
    # Several words of a prefix may lead to one pair; the rarest stands for all.
    pairs = pairs.where((F.size(both) >= F.col("needed")) & (both[0] == F.col("word")))
    # One window holds all of a short block, whose words are known already.
    short = F.size(words_of(F.col("block"))) <= F.col("window")
    shared = F.when(short, F.size(both)).otherwise(most_shared(F.col("template"), F.col("block"), F.col("window")))
    return (
        pairs.select("doc_id", "digest", "label", "template", "needed", shared.alias("shared"))
        .where(F.col("shared") >= F.col("needed"))
        .groupBy("doc_id", "digest")
        .agg(F.collect_set("label").alias("notice_labels"), F.max(F.col("shared") / F.size("template")).alias("containment"))
    )


def scan_licenses(documents: DataFrame) -> DataFrame:
    """Licence names and notices of every document, with the places of the names."""
    notices = find_notices(documents).withColumnsRenamed({"doc_id": "notice_id", "digest": "notice_digest"})
    same = F.col("doc_id").eqNullSafe(F.col("notice_id")) & (F.col("digest") == F.col("notice_digest"))
    rows = find_phrases(documents).join(notices, same, "left")
    labels = F.array_union("base_labels", F.coalesce("notice_labels", F.array().cast("array<string>")))
    return rows.select(
        "doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        F.array_join("base_labels", ",").alias("base_labels"),
        F.array_join(F.array_sort(labels), ",").alias("labels"),
        # A name found is a template held completely.
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"),
    )


def license_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """Licence names and notices of every document of a folder."""
    return scan_licenses(documents_of(spark, folder))
