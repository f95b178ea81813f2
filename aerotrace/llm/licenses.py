"""License notices in documents: fixed phrases, and an exact set-similarity join of text blocks
with notice templates.

A text matches a template where a stretch of it, a little longer than the longest template and
regardless of line breaks, holds at least the threshold share of the template's distinct words.
Blocks of twice that length that overlap by half hold every stretch. The join orders a template's
words from rare to frequent over all documents. A block with a match must hold one of the first
few (prefix filter), have enough words itself (length filter), and hold its first shared word
early enough for the rest to suffice (positional filter); only in such pairs are the stretches
compared in full.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotrace.llm.words import folded_words
from aerotrace.sources.storage import WorkTables

#: Label of each phrase whose words stand consecutively in a text that names the license.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Usual notices of licenses, which texts quote with small changes.
TEMPLATES = (
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("apache-2", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("gpl-3", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
)
THRESHOLD = 0.85
#: Words of a stretch for each word of the longest template; leaves room for comment marks and changes.
ROOM = 1.25


def _phrase_starts(words: Column, phrase: str) -> Column:
    """Places in ``words`` where those of ``phrase`` stand consecutively."""
    first, *rest = phrase.split()
    follow = lambda i: reduce(lambda a, b: a & b, [F.get(words, i + 1 + k) == w for k, w in enumerate(rest)], F.lit(True))
    return F.filter(F.transform(words, lambda w, i: F.when((w == first) & follow(i), i)), lambda i: i.isNotNull())


def _template_words(spark: SparkSession, templates) -> DataFrame:
    given = spark.createDataFrame(list(templates), "label string, template string")
    return given.withColumn("words", F.array_distinct(folded_words(F.col("template"))))


def _stretch(given: DataFrame) -> int:
    """Words of the stretches that are compared with the templates ``given``."""
    return math.ceil(ROOM * (given.select(F.max(F.size(folded_words(F.col("template"))))).first()[0] or 1))


def scan_texts(docs: DataFrame, templates=TEMPLATES, phrases: dict[str, str] = PHRASES, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without its text, in one pass over it, with

    * n_words, the number of words; none in a null text;
    * places: the first word's place and the label of every occurrence of a phrase;
    * blocks: overlapping blocks of words that hold enough words of any templates to match one;
      ``words`` has null for words of no template, ``lines`` the line of each in the first half.

    Columns of these names are replaced. ``templates`` is a short list of (label, text).
    """
    given = _template_words(docs.sparkSession, templates)
    template_words, length = [r["words"] for r in given.collect()], _stretch(given)
    known = F.array(*map(F.lit, sorted({w for t in template_words for w in t})))
    least = min((math.ceil(len(t) * threshold - 1e-9) for t in template_words), default=0)
    words = F.col("_words")
    block = lambda i: F.slice(words, i + 1, 2 * length)
    starts = F.sequence(F.lit(0), F.greatest(F.size("_line_of") - 1, F.lit(0)), F.lit(length))
    blocks = F.transform(
        F.filter(starts, lambda i: F.size(F.array_intersect(known, block(i))) >= least),
        lambda i: F.struct(
            F.transform(block(i), lambda w: F.when(F.array_contains(known, w), w)).alias("words"), F.slice("_line_of", i + 1, length).alias("lines")
        ),
    )

    def found(phrase: str, label: str) -> Column:
        at = F.when(F.array_contains(words, phrase.split()[0]), _phrase_starts(words, phrase))
        at = F.coalesce(at, F.array().cast("array<int>"))
        return F.transform(at, lambda i: F.struct(i.cast("long").alias("place"), F.lit(label).alias("label")))

    lines = F.transform(F.split(F.coalesce("text", F.lit("")), "\n"), folded_words)
    return (
        docs.withColumn("_lines", lines)
        .withColumns({"_words": F.flatten("_lines"), "_line_of": F.flatten(F.transform("_lines", lambda x, i: F.array_repeat(i, F.size(x))))})
        .withColumns(
            {
                "n_words": F.size(words).cast("long"),
                "places": F.concat(*[found(*p) for p in phrases.items()]),
                "blocks": blocks,
            }
        )
        .drop("text", "_lines", "_words", "_line_of")
    )


def matching_blocks(scanned: DataFrame, templates=TEMPLATES, threshold: float = THRESHOLD) -> DataFrame:
    """Every line from which on a stretch holds at least ``threshold`` of a template's words,
    given the result of ``scan_texts`` for the same templates and threshold: ``document`` (the
    row but its blocks; equal rows count as one), line (from 0), label, template and the best
    containment. The stretch may go on over further lines."""
    rows = scanned.select(
        F.struct(*[c for c in scanned.columns if c != "blocks"]).alias("document"), F.explode("blocks").alias("block")
    ).withColumn("held", F.array_compact(F.array_distinct("block.words")))
    counts = {r["word"]: r["count"] for r in rows.select(F.explode("held").alias("word")).groupBy("word").count().collect()}
    given = _template_words(scanned.sparkSession, templates)
    known = {w for r in given.collect() for w in r["words"]}
    order = F.array(*map(F.lit, sorted(known, key=lambda w: (counts.get(w, 0), w))))
    size = F.size("words")
    prefixes = (
        given.withColumn("words", F.array_intersect(order, F.col("words")))
        .withColumn("least", F.ceil(size * F.lit(threshold) - 1e-9))
        .select("*", F.posexplode("words").alias("position", "word"))
        .where(F.col("position") <= size - F.col("least"))
    )
    common, length = F.array_intersect("words", "held"), _stretch(given)
    # a stretch begins with a word of the template, in the first half of just one block
    stretch = lambda line, i: F.when(
        F.array_contains("words", F.get("block.words", i)),
        F.struct(line.alias("line"), F.size(F.array_intersect("words", F.slice("block.words", i + 1, length))).alias("n")),
    )
    return (
        rows.withColumn("held", F.array_intersect(order, F.col("held")))
        .select("*", F.posexplode("held").alias("place", "word"))
        .join(F.broadcast(prefixes), "word")
        # too few known words in all, or from this one on, to hold enough of the template
        .where((F.size("held") >= F.col("least")) & (F.size("held") - F.col("place") >= F.col("least")))
        # each pair once: at the rarest word that both hold
        .where((F.get(common, F.lit(0)) == F.col("word")) & (F.size(common) >= F.col("least")))
        .select("document", "label", "template", "least", size.alias("size"), F.explode(F.transform("block.lines", stretch)).alias("found"))
        .where(F.col("found.n") >= F.col("least"))
        .groupBy("document", F.col("found.line").alias("line"), "label", "template")
        .agg(F.max(F.col("found.n") / F.col("size")).alias("containment"))
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which licenses every document names, by phrase or by a notice close to a template, and
    where; ``score`` is 1 for a phrase, else the best containment of a template."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    scanned = WorkTables(spark, "licenses").write(scan_texts(docs))
    notices = (
        matching_blocks(scanned)
        .groupBy(F.col("document.doc_id").alias("_id"), F.col("document.text_key").alias("_key"))
        .agg(F.collect_set("label").alias("notices"), F.max("containment").alias("containment"))
    )
    joined = lambda labels: F.array_join(F.array_sort(labels), ",")
    base = F.array_distinct(F.transform("places", lambda p: p["label"]))
    places = F.transform("places", lambda p: p["place"])
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("text_key").eqNullSafe(F.col("_key"))
    return scanned.drop("blocks").withColumn("base", base).join(notices, same, "left").select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"),
        joined(F.col("base")).alias("base_labels"),
        joined(F.array_union("base", F.coalesce("notices", F.array().cast("array<string>")))).alias("labels"),
        F.when(F.size("base") > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"),
    )
