"""Spelling variants: rare words one edit away from a much more frequent word.

Two words are near if one inserted, deleted or replaced character turns one into the
other, which is so when their common beginning and their common end together reach the
longer one's length minus one.  Both lengths come from dense matrices of code points, one
aligned to the left and one to the right, for blocks of words at a time.

Only words that can be near share a block.  A word is cut into parts of about three
characters; an edit touches one part and leaves all before and after it, so near words
agree in everything around some part.  A block holds the words that do, and as they
differ in a few characters only, no block can hold a large share of a vocabulary.  Each
near pair is counted in one block, the one of the part with the first difference.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.session import materialize

#: Words are runs of these letters.
LETTERS = "[A-Za-zÀ-ÿ]"
MIN_LENGTH = 7
#: Length of the parts a word is cut into, and most parts of a word.
PART, MAX_PARTS = 3, 8
#: Words a task counts before it hands them on.
HELD_WORDS = 1 << 18
#: Code points compared at a time.
CELLS = 1 << 22
#: Forms are at least this many times as frequent as their variants.
RATIO = 10
#: Rounds that double the steps from a word towards its last form.  Counts grow tenfold by step, so 16 steps do.
ROOT_ROUNDS = 4


def _counted(batches: Iterator[pa.RecordBatch], min_length: int) -> Iterator[pa.RecordBatch]:
    run = re.compile(f"{LETTERS}{{{min_length},}}")
    found: Counter[str] = Counter()

    def flushed() -> pa.RecordBatch:
        out = pa.record_batch({"word": pa.array(list(found), pa.string()), "n": pa.array(list(found.values()), pa.int64())})
        found.clear()
        return out

    for batch in batches:
        for text in batch.column("text"):
            for word, n in Counter(run.findall(text.as_py() or "")).items():
                # bytes lower-case ASCII letters only
                found[word.encode().lower().decode()] += n
            if len(found) > HELD_WORDS:
                yield flushed()
    yield flushed()


def word_counts(documents: DataFrame, text_column: str = "text", min_length: int = MIN_LENGTH,
                min_count: int = 2) -> DataFrame:
    """``word, n`` for words of at least ``min_length`` letters that occur ``min_count`` times or more.

    Words are whole runs of Latin letters; ASCII letters count in lower case.  A null text has no words.
    """
    return (documents.select(F.col(text_column).alias("text"))
            .mapInArrow(lambda batches: _counted(batches, min_length), "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def _blocks(words: DataFrame) -> DataFrame:
    """Every word in the blocks of its own length and of the next shorter one, as words a letter apart meet there.

    ``size`` is the shorter length of a pair; it decides where its words are cut.  The
    characters from ``start`` to ``stop`` are those in which a block's words may differ.
    """
    sizes = words.select("word", "n", F.explode(F.expr("array(length(word), length(word) - 1)")).alias("size"))
    parts = sizes.select("*", F.expr(f"cast(least(ceil(size / {PART}), {MAX_PARTS}) AS int)").alias("parts"))
    cut = (parts.select("*", F.explode(F.expr("sequence(0, parts - 1)")).alias("part"))
           .selectExpr("word", "n", "size", "cast(part * size div parts AS int) AS start",
                       "cast((part + 1) * size div parts AS int) AS stop"))
    return cut.select("*", F.expr("xxhash64(size, start, left(word, start), right(word, size - stop))").alias("block"))


def pairs_within(block: np.ndarray, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of places with equal neighbouring values in ``block``, about ``size`` pairs at a time."""
    n = len(block)
    last = np.append(np.flatnonzero(block[1:] != block[:-1]), n - 1)
    partners = np.repeat(last, np.diff(last, prepend=-1)) - np.arange(n)
    total = np.cumsum(partners)
    i = 0
    while i < n:
        j = max(i + 1, int(np.searchsorted(total, (total[i - 1] if i else 0) + size, "right")))
        some = partners[i:j]
        left = np.repeat(np.arange(i, j), some)
        yield left, left + 1 + np.arange(len(left)) - np.repeat(np.cumsum(some) - some, some)
        i = j


def aligned(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Matrices of the words' code points from the first on and from the last back, and the lengths."""
    left = np.array(words)
    length = np.char.str_len(left)
    left = left.view(np.uint32).reshape(len(words), -1)
    if left.max(initial=0) < 256:
        left = left.astype(np.uint8)
    back = length[:, None] - 1 - np.arange(left.shape[1])
    return left, np.where(back >= 0, np.take_along_axis(left, np.maximum(back, 0), axis=1), 0), length


def _agreeing(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """With how many equal values each two rows begin."""
    differ = a != b
    first = differ.argmax(axis=1)
    return np.where(differ[np.arange(len(a)), first], first, a.shape[1])


def _near_rows(rows: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places ``i, j`` of near words in whole blocks of one ``size``."""
    block, start, stop = (rows.column(c).to_numpy() for c in ("block", "start", "stop"))
    size = rows.column("size")[0].as_py()
    left, right, length = aligned(rows.column("word").to_pylist())
    for i, j in pairs_within(block, max(1, CELLS // left.shape[1])):
        head = np.minimum(_agreeing(left[i], left[j]), size)
        # a pair belongs to its shorter length and to the part with the first difference
        own = ((np.minimum(length[i], length[j]) == size) & (start[i] == start[j])
               & (start[i] <= head) & ((head < stop[i]) | (stop[i] == size)))
        i, j, head = i[own], j[own], head[own]
        tail = np.minimum(_agreeing(right[i], right[j]), size)
        near = head + tail >= np.maximum(length[i], length[j]) - 1
        yield i[near], j[near]


def _whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of ``batches``, sorted by ``size`` and ``block``, in tables that part no block and mix no sizes."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column("size").to_numpy(), batch.column("block").to_numpy()
        begins = np.flatnonzero((keys[0][1:] != keys[0][:-1]) | (keys[1][1:] != keys[1][:-1])) + 1
        sizes = np.flatnonzero(keys[0][1:] != keys[0][:-1]) + 1
        if held and any(held[-1].column(c)[-1] != batch.column(c)[0] for c in ("size", "block")):
            yield pa.Table.from_batches(held)
            held = []
        at = 0
        for end in np.unique(np.concatenate([sizes, begins[-1:]])):
            yield pa.Table.from_batches([*held, batch.slice(at, end - at)])
            held, at = [], end
        held.append(batch.slice(at))
    if held:
        yield pa.Table.from_batches(held)


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in _whole_blocks(batches):
        n = rows.column("n").to_numpy()
        for i, j in _near_rows(rows):
            here, there = np.concatenate([i, j]), np.concatenate([j, i])
            yield pa.record_batch({"word": rows.column("word").take(pa.array(here)).combine_chunks(),
                                   "near": rows.column("word").take(pa.array(there)).combine_chunks(), "near_n": n[there]})


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n`` for every two near words of ``words`` (``word, n``, each word once), both ways."""
    return (_blocks(words).repartition("block").sortWithinPartitions("size", "block")
            .mapInArrow(_near, "word string, near string, near_n long"))


def with_roots(forms: DataFrame) -> DataFrame:
    """``forms`` (``word, form``) with ``root``, the last form that following forms leads to."""
    steps = forms.select("word", F.col("form").alias("root"))
    for _ in range(ROOT_ROUNDS):
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return forms.join(steps, "word")


def spelling_groups(spark: SparkSession, words: DataFrame, ratio: int = RATIO) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every row of ``words`` (``word, n``, each word once).

    ``form`` is the most frequent near word (of equally frequent ones the first in code-point
    order) if it occurs at least ``ratio`` times as often as the word, else null.  ``root`` is
    where following forms ends: the word itself if it has no form.
    """
    words = materialize(spark, words, "spelling")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("form"))).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    joined = words.join(near, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "best")
    has_form = -F.col("best.n") >= ratio * F.col("n")
    found = materialize(spark, joined.select("word", "n", "n_near", F.when(has_form, F.col("best.form")).alias("form"),
                                             F.when(has_form, -F.col("best.n")).alias("form_n")), "spelling")
    roots = with_roots(found.where("form IS NOT NULL").select("word", "form")).select("word", "root")
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
