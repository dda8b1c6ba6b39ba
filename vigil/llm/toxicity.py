"""Toxicity by a chain of linear classifiers.

The categories (0/1 columns of a label table) are predicted one after another.  Each
has a logistic regression on the words of a text and their first letters, which
catch inflected forms; from the second on, the probabilities of the earlier
categories are features too.  While training, those come from models that have not
seen the row (out-of-fold), as they will when new texts are scored.

The models learn from a bounded sample of labelled texts; every text is scored whole.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm import text as tx
from vigil.llm.linear import logistic

#: Lengths in bytes of the word beginnings that are features.
BEGINNINGS = (4, 5, 6)
#: Words and beginnings that a model keeps: those that tell the classes apart best.
FEATURES = 4096
FOLDS = 3


class Linear(NamedTuple):
    """A logistic regression: sorted feature hashes, their weights, those of earlier categories, and a constant."""

    feature: np.ndarray
    weight: np.ndarray
    earlier: np.ndarray
    constant: float


def features(w: tx.Words) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every word and word beginning, with repeats."""
    text = w.text_of_word()
    lower = np.arange(256, dtype=np.uint64)
    lower[65:91] += np.uint64(32)
    texts, hashes, packed = [text], [w.hash], np.zeros(len(text), np.uint64)
    for k in range(max(BEGINNINGS)):
        packed = packed << np.uint64(8) | lower[w.data[np.minimum(w.start + k, max(len(w.data) - 1, 0))]]
        if k + 1 in BEGINNINGS:
            long = w.end - w.start > k
            texts.append(text[long])
            hashes.append(tx.mix((packed[long] << np.uint64(8)) + np.uint64(k)))
    return np.concatenate(texts), np.concatenate(hashes)


def _distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in tx.slices(batches):
        text, found = features(tx.words(batch.column("text"), tx.ALPHANUMERIC))
        order = np.lexsort((found, text))
        text, found = text[order], found[order]
        new = np.ones(len(text), bool)
        new[1:] = (text[1:] != text[:-1]) | (found[1:] != found[:-1])
        yield pa.record_batch({"labels": batch.column("labels"), "weight": batch.column("weight"),
                               "features": tx.lists(found[new].view(np.int64), np.bincount(text[new], minlength=len(batch)))})


def _fit(names: np.ndarray, row: np.ndarray, column: np.ndarray, earlier: np.ndarray, y: np.ndarray, w: np.ndarray, rows: np.ndarray) -> Linear:
    """A model of the given ``rows``; ``row`` and ``column`` say which rows have which of the features ``names``."""
    if not len(rows) or y[rows].min() == y[rows].max():
        share = y[rows].mean() if len(rows) else 0.0
        return Linear(np.empty(0, np.uint64), np.empty(0), np.zeros(earlier.shape[1]), 30 * (2 * share - 1))
    renumbered = np.full(len(y), -1)
    renumbered[rows] = np.arange(len(rows))
    own = renumbered[row] >= 0
    row, column = renumbered[row[own]], column[own]
    y, w, earlier = y[rows], w[rows], earlier[rows]
    # chi-square of each feature's presence against the category
    seen, positive = np.bincount(column, minlength=len(names)), np.bincount(column, y[row], len(names))
    expected = seen * y.mean()
    gain = np.where(seen >= 3, (positive - expected) ** 2 / np.maximum(expected * (1 - y.mean()), 1e-9), 0)
    best = np.sort(np.argsort(-gain, kind="stable")[:FEATURES])
    place = np.full(len(names), -1)
    place[best] = np.arange(len(best))
    kept = place[column] >= 0
    n, k = earlier.shape
    b = logistic(np.concatenate([row[kept], np.repeat(np.arange(n), k)]),
                 np.concatenate([place[column[kept]], len(best) + np.tile(np.arange(k), n)]),
                 np.concatenate([np.ones(kept.sum()), earlier.ravel()]), y, w, len(best) + k)
    return Linear(names[best], b[:len(best)], b[len(best):-1], float(b[-1]))


def _predict(models: Sequence[Linear], row: np.ndarray, feature: np.ndarray, earlier: np.ndarray) -> np.ndarray:
    """Probabilities of one category after another, one column each; ``earlier`` begins the chain."""
    for m in models:
        at = np.minimum(np.searchsorted(m.feature, feature), max(len(m.feature) - 1, 0))
        known = m.feature[at] == feature if len(m.feature) else np.zeros(len(feature), bool)
        margin = m.constant + earlier @ m.earlier + np.bincount(row[known], m.weight[at[known]], minlength=len(earlier))
        earlier = np.column_stack([earlier, 1 / (1 + np.exp(-np.clip(margin, -30, 30)))])
    return earlier


def train(documents: DataFrame, labels: DataFrame, categories: Sequence[str], id_column: str = "doc_id",
          sample: int = 5000) -> list[Linear]:
    """Fit the chain on at most ``sample`` labelled documents, half of them of the last category.

    The sample is drawn by a hash of the ids and weighted back to the labels' true shares.
    Rows without all labels are left out.  A category with one value only is predicted as such.
    """
    last = F.col(categories[-1])
    labels = labels.select(F.col(id_column).alias("id"), *(F.col(c).cast("double") for c in categories)).dropna()
    total = {r[0]: r[1] for r in labels.groupBy(last > 0.5).count().collect()}
    chosen = None
    for kind in (True, False):
        part = labels.where((last > 0.5) == kind).orderBy(F.xxhash64("id"), "id").limit(sample // 2).withColumn(
            "weight", F.lit(max(1.0, total.get(kind, 0) / (sample // 2))))
        chosen = part if chosen is None else chosen.union(part)
    # the sample bounds what is broadcast here and collected below
    rows = (documents.select(F.col(id_column).alias("id"), F.col("text"))
            .join(F.broadcast(chosen.select("id", "weight", F.array(*categories).alias("labels"))), "id")
            .select("labels", "weight", "text")
            .mapInArrow(_distinct, "labels array<double>, weight double, features array<long>")).toArrow().combine_chunks()
    lists = rows.column("features").combine_chunks() if len(rows) else pa.array([], pa.list_(pa.int64()))
    y = np.array(rows.column("labels").to_pylist(), float).reshape(-1, len(categories))
    w = rows.column("weight").to_numpy()
    w = w / w.mean() if len(w) else w
    row = np.repeat(np.arange(len(rows), dtype=np.int32), lists.value_lengths().to_numpy(zero_copy_only=False))
    feature = lists.flatten().to_numpy().view(np.uint64)
    # drop what is too rare to learn from before anything is copied
    names, seen = np.unique(feature, return_counts=True)
    names = names[seen >= 3]
    column = np.searchsorted(names, feature).astype(np.int32)
    common = names[np.minimum(column, max(len(names) - 1, 0))] == feature if len(names) else np.zeros(len(feature), bool)
    row, feature, column = row[common], feature[common], column[common]
    del rows, lists
    fold, everything = np.random.default_rng(0).integers(0, FOLDS, len(y)), np.arange(len(y))
    models, earlier = [], np.empty((len(y), 0))
    for k in range(len(categories)):
        models.append(_fit(names, row, column, earlier, y[:, k], w, everything))
        if k < len(categories) - 1:
            unseen = np.zeros(len(y))
            for f in range(FOLDS):
                model = _fit(names, row, column, earlier, y[:, k], w, np.flatnonzero(fold != f))
                unseen[fold == f] = _predict([model], row, feature, earlier)[fold == f, -1]
            earlier = np.column_stack([earlier, unseen])
    return models


def _scored(batches: Iterator[pa.RecordBatch], models: list[Linear]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Slices of the batches with the probabilities of all categories for each row."""
    known = np.unique(np.concatenate([m.feature for m in models]))
    likely = np.zeros(1 << 20, bool)
    likely[known & np.uint64(len(likely) - 1)] = True
    for batch in tx.slices(batches):
        row, feature = features(tx.words(batch.column("text"), tx.ALPHANUMERIC))
        some = likely[feature & np.uint64(len(likely) - 1)]
        pairs = np.unique(np.rec.fromarrays([row[some], feature[some]]))
        yield batch, _predict(models, pairs["f0"], pairs["f1"], np.empty((len(batch), 0)))


def _shared(spark: SparkSession, models: list[Linear]) -> Broadcast:
    """The models as plain tuples: broadcast values are unpickled without this package."""
    return spark.sparkContext.broadcast([tuple(m) for m in models])


def toxicity(spark: SparkSession, documents: DataFrame, labels: DataFrame, categories: Sequence[str] = ("toxic",),
             id_column: str = "doc_id", sample: int = 5000) -> DataFrame:
    """The id of every document and its probability of each category, under the category's name.

    A null or empty text has no words and gets what the constants say.
    """
    models = _shared(spark, train(documents, labels, categories, id_column, sample))

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found in _scored(batches, [Linear(*m) for m in models.value]):
            yield pa.record_batch({"id": batch.column("id"), **{c: found[:, k] for k, c in enumerate(categories)}})

    return documents.select(F.col(id_column).alias("id"), "text").mapInArrow(
        scores, ", ".join(["id long", *(f"`{c}` double" for c in categories)])).withColumnRenamed("id", id_column)


def without_toxic(spark: SparkSession, documents: DataFrame, labels: DataFrame,
                  categories: Sequence[str] = ("quality", "toxic"), threshold: float = 0.5) -> DataFrame:
    """The rows of ``documents`` whose probability of the last category is below ``threshold``.

    A null text is scored as an empty one.
    """
    models = _shared(spark, train(documents, labels, categories))

    def below(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found in _scored(batches, [Linear(*m) for m in models.value]):
            yield batch.filter(pa.array(found[:, -1] < threshold))

    return documents.mapInArrow(below, documents.schema)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxic documents by a chain that first judges quality, which toxic documents seldom lack."""
    found = toxicity(spark, spark.read.parquet(f"{sf_dir}/documents.parquet"),
                     spark.read.parquet(f"{sf_dir}/labels.parquet"), ("quality", "toxic"))
    return found.select("doc_id", (F.col("toxic") >= 0.5).alias("toxic"), F.col("toxic").alias("score"),
                        F.col("quality").alias("quality_score"))
