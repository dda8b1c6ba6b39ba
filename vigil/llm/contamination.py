"""Benchmark passages in a training corpus.

A benchmark item is cut into windows of consecutive words.  Containing a window
means containing all of it, so one of its words is enough to find it by: its
rarest in the whole corpus.  Each document word is looked up among these rare
words; a match at position ``p`` of a word that stands at ``k`` in the window fixes
where the window would begin, ``p - k``.  Windows that would reach over an end of
the text are left out, the others compared word for word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm import text as tx
from vigil.session import materialize

#: Windows sent to the executors at a time (at most 100 bytes each); more take further passes.
WINDOWS_AT_ONCE = 200_000


class Index(NamedTuple):
    """Windows in ascending order of their rarest word."""

    rare: np.ndarray
    offset: np.ndarray
    length: np.ndarray
    words: np.ndarray
    items: np.ndarray


def _item_windows(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in tx.slices(batches):
        w = tx.words(batch.column("text"), tx.ALPHANUMERIC)
        rows, found = [], []
        for i, (a, b) in enumerate(zip(w.first[:-1], w.first[1:], strict=True)):
            for k in range(a, max(b - size + 1, a + (b > a))):
                rows.append(i)
                found.append(w.hash[k:min(k + size, b)])
        flat = np.concatenate([*found, np.empty(0, np.uint64)]).view(np.int64)
        yield pa.record_batch({"item": batch.column("item").take(pa.array(rows, pa.int64())),
                               "words": tx.lists(flat, [len(x) for x in found])})


def _index(windows: DataFrame, size: int) -> Index:
    rows = windows.toArrow().combine_chunks().to_pydict()
    order = np.argsort(np.array([x & 0xFFFFFFFFFFFFFFFF for x in rows["rare"]], np.uint64), kind="stable")
    words = np.zeros((len(order), size), np.uint64)
    for row, k in enumerate(order):
        words[row, :len(rows["words"][k])] = np.array(rows["words"][k], np.int64).view(np.uint64)
    pick = lambda name, kind: np.array([rows[name][k] for k in order], kind)
    items = np.empty(len(order), object)
    items[:] = [rows["items"][k] for k in order]
    return Index(pick("rare", np.int64).view(np.uint64), pick("offset", np.int64),
                 np.array([len(rows["words"][k]) for k in order], np.int64), words, items)


def _find(w: tx.Words, index: Index) -> tuple[np.ndarray, np.ndarray]:
    """The first word of every occurrence of a window, and the window."""
    likely = np.zeros(1 << 16, bool)
    likely[index.rare & np.uint64(len(likely) - 1)] = True
    at = np.flatnonzero(likely[w.hash & np.uint64(len(likely) - 1)])
    low, high = (np.searchsorted(index.rare, w.hash[at], side) for side in ("left", "right"))
    n = high - low
    window = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n - low, n)
    at = np.repeat(at, n)
    text = np.searchsorted(w.first, at, "right") - 1
    start = at - index.offset[window]
    fits = (start >= w.first[text]) & (start + index.length[window] <= w.first[text + 1])
    start, window = start[fits], window[fits]
    for k in range(index.words.shape[1]):
        inside = k < index.length[window]
        same = ~inside | (w.hash[np.minimum(start + k, len(w.hash) - 1)] == index.words[window, k])
        start, window = start[same], window[same]
    return start, window


def _hits(batches: Iterator[pa.RecordBatch], index: Index) -> Iterator[pa.RecordBatch]:
    for batch in tx.slices(batches):
        w = tx.words(batch.column("text"), tx.ALPHANUMERIC)
        start, window = _find(w, index)
        cover = np.zeros(len(w.hash) + 1, np.int64)
        np.add.at(cover, start, 1)
        np.add.at(cover, start + index.length[window], -1)
        hit = np.flatnonzero(np.cumsum(cover)[:-1])
        text = np.searchsorted(w.first, hit, "right") - 1
        items: list[set[str]] = [set() for _ in range(len(batch))]
        for row, k in {*zip((np.searchsorted(w.first, start, "right") - 1).tolist(), window.tolist(), strict=True)}:
            items[row].update(index.items[k])
        yield pa.record_batch({
            "id": batch.column("id"), "n_words": np.diff(w.first),
            "hit": tx.lists(hit - w.first[text], np.bincount(text, minlength=len(batch))),
            "items": pa.array([list(x) for x in items], pa.list_(pa.string()))})


def _clean(batches: Iterator[pa.RecordBatch], index: Index) -> Iterator[pa.RecordBatch]:
    for batch in tx.slices(batches):
        w = tx.words(batch.column("text"), tx.ALPHANUMERIC)
        clean = np.ones(len(batch), bool)
        clean[np.searchsorted(w.first, _find(w, index)[0], "right") - 1] = False
        yield batch.filter(pa.array(clean))


def _indexes(spark: SparkSession, texts: DataFrame, benchmark: DataFrame, size: int) -> Iterator[Broadcast]:
    """The windows of all items under their rarest words, in parts of bounded size."""
    windows = benchmark.mapInArrow(lambda batches: _item_windows(batches, size), "item string, words array<long>")
    words = windows.select("item", "words", F.posexplode("words").alias("offset", "word"))
    windows = materialize(
        spark, words.join(tx.word_counts(texts, tx.ALPHANUMERIC), "word", "left").groupBy("words").agg(
            F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "offset", "word")).alias("least"),
            F.collect_set("item").alias("items"))
        .select("words", "items", F.col("least.offset").alias("offset"), F.col("least.word").alias("rare")), "contamination")
    parts = max(1, math.ceil(windows.count() / WINDOWS_AT_ONCE))
    for k in range(parts):
        part = windows.where(F.pmod(F.xxhash64("words"), F.lit(parts)) == k)
        # a plain tuple: broadcast values are unpickled without this package
        yield spark.sparkContext.broadcast(tuple(_index(part, size)))


def contamination(spark: SparkSession, documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id",
                  item_column: str = "item_id", text_column: str = "text", window_words: int = 10) -> DataFrame:
    """``id, n_words, n_hit, items, contaminated`` for every document.

    Words are runs of ASCII digits, ASCII letters (in lower case) and characters
    beyond ASCII.  An item with fewer than ``window_words`` words is one window; one
    without words has none.  ``n_hit`` counts the document's words inside any
    occurrence of any window, ``items`` are the sorted ids (as text) of the items that
    have occurring windows.  Windows of an item without an id count as hits only.
    A null text has no words; rows repeated under one document id count as one.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    items = benchmark.select(F.col(item_column).cast("string").alias("item"), F.col(text_column).alias("text"))
    found = None
    for index in _indexes(spark, texts, items, window_words):
        part = texts.mapInArrow(lambda batches, index=index: _hits(batches, Index(*index.value)),
                                "id long, n_words long, hit array<long>, items array<string>")
        found = part if found is None else found.union(part)
    found = found.groupBy("id").agg(F.max("n_words").alias("n_words"), F.flatten(F.collect_list("hit")).alias("hit"),
                                    F.flatten(F.collect_list("items")).alias("items"))
    n_hit = F.size(F.array_distinct("hit")).cast("long")
    return found.select(F.col("id").alias(id_column), "n_words", n_hit.alias("n_hit"),
                        F.array_sort(F.array_distinct("items")).alias("items"), (n_hit > 0).alias("contaminated"))


def without_benchmark_passages(spark: SparkSession, documents: DataFrame, benchmark: DataFrame,
                               window_words: int = 10) -> DataFrame:
    """The rows of ``documents`` that hold no window of a benchmark item; those without text stay."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text")
    rest = documents
    for index in _indexes(spark, documents, items, window_words):
        rest = rest.mapInArrow(lambda batches, index=index: _clean(batches, Index(*index.value)), documents.schema)
    return rest


def document_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents hold passages of which benchmark items."""
    found = contamination(spark, spark.read.parquet(f"{sf_dir}/documents.parquet"),
                          spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")
