"""License texts in documents.

Short phrases name a license outright; they count where their words stand one after
another.  Longer notices are found even when worded a little differently: a stretch
of text matches a notice if it holds at least four fifths of the notice's distinct words.

This is an exact containment join.  Each notice's words are ordered by how often they
occur in the whole corpus.  A match can miss only so many words, so it must hold one of
the few rarest.  Only around those is the text looked at, in stretches no longer than
the notice allows, and every place that matches is returned.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm import text as tx

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Usual wordings of notices, by label.
NOTICES = {
    "apache-2.0": "Licensed under the Apache License, Version 2.0",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted "
           "provided that the following conditions are met",
    "creative-commons-4.0": "Licensed under CC BY 4.0",
    "gpl-3.0": "This work is licensed under the GNU General Public License, version 3",
    "mit": "Released under the MIT License",
    "mit-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
                "and associated documentation files",
    "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}


_BLOCKS = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("share", pa.float64())]))


class Notice(NamedTuple):
    """A notice's distinct words, those of which a match must hold one, and its limits."""

    label: str
    words: frozenset[int]
    rare: np.ndarray
    least: int
    stretch: int


def _hashes(text: str) -> np.ndarray:
    return tx.words(pa.array([text]), tx.ALPHANUMERIC).hash


def prepare(documents: DataFrame, notices: Mapping[str, str], percent: int) -> list[Notice]:
    """Order the notices' words by their frequency in all of ``documents``."""
    hashes = {label: _hashes(text) for label, text in notices.items()}
    wanted = sorted({int(h) for row in hashes.values() for h in row.view(np.int64)})
    uses = {r["word"]: r["n"] for r in tx.word_counts(documents, tx.ALPHANUMERIC).where(F.col("word").isin(wanted)).collect()}
    out = []
    for label, row in hashes.items():
        words = sorted({int(h) for h in row.view(np.int64)}, key=lambda h: (uses.get(h, 0), h))
        least = math.ceil(percent * len(words) / 100)
        rare = np.array(words[:len(words) - least + 1], np.int64).view(np.uint64)
        out.append(Notice(label, frozenset(int(h) for h in row), rare, least, math.ceil(len(row) * 100 / percent)))
    return out


def blocks(words: list[int], notice: Notice) -> Iterator[tuple[int, int, int]]:
    """Start, end (exclusive) and number of the notice's words of each match in ``words``, from the left.

    Stretches overlap, so the first that matches is only where the search begins: of
    those that overlap it, the one with most of the notice's words is the match, then
    the shortest, then the first.  The search goes on behind it.
    """
    places = [k for k, word in enumerate(words) if word in notice.words]
    begin = 0
    while begin < len(places):
        held: Counter[int] = Counter()
        left, until, best = begin, None, None
        for right in range(begin, len(places)):
            held[words[places[right]]] += 1
            # a stretch begins with a word that it doesn't hold again
            while places[right] - places[left] >= notice.stretch or held[words[places[left]]] > 1:
                first = words[places[left]]
                held[first] -= 1
                if not held[first]:
                    del held[first]
                left += 1
            if until is not None and places[left] > until:
                break
            if len(held) >= notice.least:
                until = places[right] if until is None else until
                found = (-len(held), places[right] - places[left], left, right)
                best = found if best is None else min(best, found)
        if best is None:
            return
        count, _, left, right = best
        yield places[left], places[right] + 1, -count
        begin = right + 1


def _matches(w: tx.Words, notice: Notice) -> Iterator[tuple[int, dict]]:
    """Text number and block of each match."""
    at = np.flatnonzero(np.isin(w.hash, notice.rare))
    text = np.searchsorted(w.first, at, "right") - 1
    starts = np.maximum(w.first[text], at - notice.stretch + 1)
    ends = np.minimum(w.first[text + 1], at + notice.stretch)
    # surroundings that overlap are looked at once, together
    apart = np.flatnonzero(np.concatenate([[True], (starts[1:] >= ends[:-1]) | (text[1:] != text[:-1])])) if len(at) else at
    for k, after in zip(apart.tolist(), [*apart[1:].tolist(), len(at)]):
        offset = int(starts[k] - w.first[text[k]])
        for start, end, count in blocks(w.hash[starts[k]:ends[after - 1]].tolist(), notice):
            yield int(text[k]), {"label": notice.label, "start": offset + start, "end": offset + end, "share": count / len(notice.words)}


def _scan(batches: Iterator[pa.RecordBatch], phrases: Mapping[str, str], notices: list[Notice]) -> Iterator[pa.RecordBatch]:
    patterns = [(label, _hashes(phrase)) for phrase, label in phrases.items()]
    for batch in tx.slices(batches):
        w = tx.words(batch.column("text"), tx.ALPHANUMERIC)
        rows = [{"places": [], "phrases": set(), "blocks": []} for _ in range(len(batch))]
        for label, pattern in patterns:
            hashes, at = tx.runs(w, len(pattern))
            for place in at[hashes == tx.runs(w._replace(first=np.array([0, len(pattern)]), hash=pattern), len(pattern))[0]].tolist():
                text = int(np.searchsorted(w.first, place, "right")) - 1
                rows[text]["places"].append(place - int(w.first[text]))
                rows[text]["phrases"].add(label)
        for notice in notices:
            for text, block in _matches(w, notice):
                rows[text]["blocks"].append(block)
        yield pa.record_batch({
            "id": batch.column("id"), "n_words": np.diff(w.first),
            "places": pa.array([r["places"] for r in rows], pa.list_(pa.int64())),
            "phrases": pa.array([sorted(r["phrases"]) for r in rows], pa.list_(pa.string())),
            "blocks": pa.array([sorted(r["blocks"], key=lambda b: (b["start"], b["end"], b["label"])) for r in rows], _BLOCKS)})


def licenses(documents: DataFrame, phrases: Mapping[str, str] = PHRASES, notices: Mapping[str, str] = NOTICES,
             percent: int = 80, id_column: str = "doc_id") -> DataFrame:
    """``id, n_words, places, phrases, blocks, notices, score`` for every document.

    Words are runs of ASCII digits, ASCII letters (in lower case) and characters beyond
    ASCII.  ``places`` are the words (from 0) at which phrases begin.  ``blocks`` are the
    places of notices: the ``label``, the words from ``start`` up to ``end``, and the
    ``share`` of the notice's words that they hold, ``percent`` at least.  Blocks of one
    notice don't overlap.  ``phrases`` and ``notices`` are the labels found, and ``score``
    is the best match: 1 for a phrase, else the largest share.  A null or empty text has
    no words and no labels.
    """
    texts = documents.select(F.col(id_column).alias("id"), "text")
    prepared = prepare(texts, notices, percent)
    found = texts.mapInArrow(
        lambda batches: _scan(batches, phrases, prepared),
        "id long, n_words long, places array<long>, phrases array<string>, "
        "blocks array<struct<label string, start long, end long, share double>>")
    return found.withColumns({
        "notices": F.array_sort(F.array_distinct("blocks.label")),
        "score": F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("blocks.share"), F.lit(0.0))),
    }).withColumnRenamed("id", id_column)


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License phrases and notices of every document."""
    found = licenses(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min("places").alias("first_word"),
        F.array_max("places").alias("last_word"), F.concat_ws(",", "phrases").alias("base_labels"),
        F.concat_ws(",", F.array_sort(F.array_union("phrases", "notices"))).alias("labels"), "score")
