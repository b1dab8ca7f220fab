"""License notices in texts: diagonal voting of word 4-grams against license templates.

Every rolling 4-gram of every text joins the template positions that hold the same
words. Matches of one notice lie on one diagonal (position in text minus position
in template); neighbouring diagonals, which arise where words were added or
left out, are merged. Each span that covers enough of its template is then compared
with it word by word. Related licenses share most of their words, so of spans that
overlap only the one most like its template counts.
"""

from __future__ import annotations

import re
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from digitspark.llm.flat_text import chunks, flat_bytes, lower_ascii, span_hashes, window_hashes, word_bounds
from digitspark.runtime import ship_package
from digitspark.sources.tables import read_table

# Phrases that name a license outright, with its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# The usual notices of common licenses, with their labels.
CREATIVE_COMMONS = {
    "cc-by": "Attribution",
    "cc-by-sa": "Attribution-ShareAlike",
    "cc-by-nd": "Attribution-NoDerivatives",
    "cc-by-nc": "Attribution-NonCommercial",
    "cc-by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "cc-by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}
GNU = {"gpl": "GNU General Public License", "lgpl": "GNU Lesser General Public License", "agpl": "GNU Affero General Public License"}
TEMPLATES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("mit", "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software"),
    ("apache", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License"),
    *((label, f"you can redistribute it and/or modify it under the terms of the {name} as published by the Free Software Foundation") for label, name in GNU.items()),
    *((label, f"You should have received a copy of the {name} along with this program") for label, name in GNU.items()),
    *((label, f"This work is licensed under the {name}, version 3") for label, name in GNU.items()),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("epl", "This program and the accompanying materials are made available under the terms of the Eclipse Public License"),
    *((label, f"This work is licensed under a Creative Commons {name} 4.0 International License") for label, name in CREATIVE_COMMONS.items()),
    *((label, f"This work is licensed under the Creative Commons {name} 3.0 Unported License") for label, name in CREATIVE_COMMONS.items()),
    ("cc0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
]

GRAM = 4
NEAR_DIAGONALS = 3
MIN_COVER = 0.5  # of a template's 4-grams, for a span to be compared word by word
MIN_LIKENESS = 0.75  # share of words that a notice and its template have in the same order
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {code: code + 32 for code in range(65, 91)}
NOTICE = pa.schema({"copy": pa.int64(), "label": pa.string(), "first_word": pa.int64(), "last_word": pa.int64(), "likeness": pa.float64()})
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum() or chr(b).isupper())


def _word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    flat, offsets = flat_bytes(column)
    flat = lower_ascii()[flat]
    starts, ends, bounds = word_bounds(flat, offsets, SEPARATORS)
    return span_hashes(flat, starts, ends), bounds


def _grams(hashes: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text and word position of each window of ``width`` words that lies in one text."""
    grams = window_hashes(hashes, width)
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    at = np.flatnonzero(row[: len(grams)] == row[width - 1 :]) if len(grams) else np.zeros(0, int)
    return grams[at].view(np.int64), row[at], at - bounds[row[at]]


def named_licenses(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, the hash of id and text (``copy``), n_words, and places, first and last position and labels of the phrases."""

    def find(batches):
        phrases = [(_word_hashes(pa.array([p]))[0], label) for p, label in PHRASES.items()]
        for batch in chunks(batches):
            hashes, bounds = _word_hashes(batch.column("text"))
            rows, places, labels = [], [], []
            for words, label in phrases:
                grams, row, at = _grams(hashes, bounds, len(words))
                hit = grams == window_hashes(words, len(words)).view(np.int64)[0]
                rows.append(row[hit])
                places.append(at[hit])
                labels += [label] * int(hit.sum())
            row, place = np.concatenate(rows), np.concatenate(places)
            n = np.bincount(row, minlength=len(batch))
            first, last = np.full(len(batch), np.iinfo(np.int64).max), np.full(len(batch), -1)
            np.minimum.at(first, row, place)
            np.maximum.at(last, row, place)
            found: list[set] = [set() for _ in range(len(batch))]
            for r, label in zip(row, labels, strict=True):
                found[r].add(label)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "copy": batch.column("copy"), "n_words": np.diff(bounds), "n_base": n,
                "first_word": pa.array(first, mask=n == 0), "last_word": pa.array(last, mask=n == 0),
                "base": pa.array([sorted(x) for x in found], pa.list_(pa.string()))})

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, copy long, n_words long, n_base long, first_word long, last_word long, base array<string>"
    return docs.select("doc_id", F.xxhash64("doc_id", "text").alias("copy"), "text").mapInArrow(find, schema)


def template_grams(spark: SparkSession, templates: list[tuple[str, str]]) -> DataFrame:
    """(gram, template, label, at, grams) for every position of every template."""
    hashes, bounds = _word_hashes(pa.array([text for _, text in templates]))
    grams, row, at = _grams(hashes, bounds, GRAM)
    sizes = np.bincount(row)
    rows = [(int(g), int(r), templates[r][0], int(a), int(sizes[r])) for g, r, a in zip(grams, row, at, strict=True)]
    return spark.createDataFrame(rows, "gram long, template int, label string, at long, grams long")


def candidate_spans(texts: DataFrame, templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """Spans of words with ``MIN_COVER`` of a template's 4-grams: copy, template, first_word and last_word.

    ``texts`` holds each text with a number of its own, ``copy``, which repeated rows share.
    """

    def roll(batches):
        for batch in chunks(batches):
            grams, row, at = _grams(*_word_hashes(batch.column("text")), GRAM)
            yield pa.record_batch({"copy": batch.column(0).take(pa.array(row)), "gram": grams, "place": at})

    grams = texts.mapInArrow(roll, "copy long, gram long, place long")
    known = template_grams(texts.sparkSession, templates)
    votes = grams.join(F.broadcast(known), "gram").withColumn("diagonal", F.col("place") - F.col("at"))
    template = ["copy", "template", "grams"]
    diagonals = votes.groupBy(*template, "diagonal").agg(
        F.count_distinct("at").alias("votes"), F.min("place").alias("first_word"), (F.max("place") + GRAM - 1).alias("last_word"))
    along = Window.partitionBy("copy", "template").orderBy("diagonal")
    apart = F.coalesce((F.col("diagonal") - F.lag("diagonal").over(along) > NEAR_DIAGONALS).cast("int"), F.lit(0))
    merged = diagonals.withColumn("_apart", apart).withColumn("_group", F.sum("_apart").over(along))
    spans = merged.groupBy(*template, "_group").agg(F.sum("votes").alias("votes"), F.min("first_word").alias("first_word"), F.max("last_word").alias("last_word"))
    return spans.where(F.col("votes") >= MIN_COVER * F.col("grams")).select("copy", "template", "first_word", "last_word")


def verified(words: list[str], spans: list[dict], templates: list[list[str]]) -> list[tuple[int, int, int, float]]:
    """(template, first word, last word, likeness) of the spans that are notices, the likest first; none overlap.

    A span grows by the words that its first and last 4-gram may have missed. Likeness is the share of words in common, in order.
    """
    found = []
    for span in spans:
        template = templates[span["template"]]
        first, last = max(0, span["first_word"] - GRAM), min(len(words), span["last_word"] + 1 + GRAM)
        blocks = [b for b in SequenceMatcher(None, template, words[first:last], autojunk=False).get_matching_blocks() if b.size]
        inside = blocks[-1].b + blocks[-1].size - blocks[0].b if blocks else 0
        likeness = 2 * sum(b.size for b in blocks) / (len(template) + inside)
        if likeness >= MIN_LIKENESS:
            found.append((span["template"], first + blocks[0].b, first + blocks[0].b + inside - 1, likeness))
    taken = np.zeros(len(words), bool)
    chosen = []
    for notice in sorted(found, key=lambda n: (-n[3], n[1] - n[2], n[0])):
        if not taken[notice[1] : notice[2] + 1].any():
            taken[notice[1] : notice[2] + 1] = True
            chosen.append(notice)
    return chosen


def notice_spans(texts: DataFrame, templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """The license notices of each text (copy, text): copy, label, first_word, last_word and likeness (0 to 1)."""
    spans = candidate_spans(texts, templates).groupBy("copy").agg(F.collect_list(F.struct("template", "first_word", "last_word")).alias("spans"))
    sought = [WORD.findall(text.lower()) for _, text in templates]

    def verify(batches):
        for batch in batches:
            rows = [(copy, templates[t][0], first, last, likeness)
                    for copy, text, found in zip(*(batch.column(c).to_pylist() for c in ("copy", "text", "spans")), strict=True)
                    for t, first, last, likeness in verified(WORD.findall(text.translate(LOWER)), found, sought)]
            yield pa.RecordBatch.from_pylist([dict(zip(NOTICE.names, row, strict=True)) for row in rows], NOTICE)

    held = texts.join(spans, "copy").dropDuplicates(["copy"]).select("copy", "text", "spans")
    return held.mapInArrow(verify, "copy long, label string, first_word long, last_word long, likeness double")


def scan(docs: DataFrame) -> DataFrame:
    """Licenses of each row: the phrases' places and labels, and all labels with the notices' own.

    score is 1 where a license is named, else the likeness of the best notice. A null text has no words.
    """
    ship_package(docs.sparkSession)
    texts = docs.where("text is not null").select(F.xxhash64("doc_id", "text").alias("copy"), "text")
    notices = notice_spans(texts).groupBy("copy").agg(F.collect_set("label").alias("own"), F.max("likeness").alias("likeness"))
    joined = named_licenses(docs).join(notices, "copy", "left")
    own = F.coalesce("own", F.array().cast("array<string>"))
    return joined.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        F.array_join("base", ",").alias("base_labels"),
        F.array_join(F.sort_array(F.array_union("base", own)), ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("likeness", F.lit(0.0))).alias("score"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License labels of every document."""
    return scan(read_table(spark, tables_dir, "documents"))
