"""Alignment of two tokenizers over the same texts.

Both tokenizers cut a text into byte ranges.  Where ranges of both end at the same byte,
the text falls into groups: the smallest stretches that both cut out whole.  Tokens that
share a group are linked.

Most places where both tokenizers begin a token with a space are such common ends.  These
*anchors*, once the byte offsets are seen to agree, cut the texts into short windows, mostly
of one word.  The same windows come again and again, so of all windows with the same pair of
id tuples one is aligned, and the result serves for all.

How often an id pair is linked is counted over the whole corpus, in documents.  Texts are
worked on in chunks of a megabyte, and only the distinct pairs of a chunk are joined with
the counts, not those of every document.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from vigil.llm import bpe
from vigil.llm import text as tx
from vigil.session import materialize

#: Bytes of text in a chunk.
CHUNK_BYTES = 1 << 20

_FIGURES = ("n_a", "n_b", "n_groups", "n_links")


class Tokens(NamedTuple):
    """Token ids of several texts: text ``i`` has those from ``first[i]`` to ``first[i + 1]``."""

    ids: np.ndarray
    first: np.ndarray

    def of(self, chosen: np.ndarray) -> Tokens:
        """Only those of the texts that ``chosen`` marks."""
        sizes = np.diff(self.first)
        return Tokens(self.ids[np.repeat(chosen, sizes)], np.append(0, np.cumsum(sizes[chosen])))


class Spelling:
    """The bytes that each id of a vocabulary stands for."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = pa.array(tokens, pa.large_binary())
        self.size = np.array([len(t) for t in tokens])
        self.spaced = np.array([t.startswith(b" ") for t in tokens])

    def texts(self, tokens: Tokens) -> pa.Array:
        """The texts that the tokens spell."""
        found = self.tokens.take(pa.array(tokens.ids))
        ends = np.frombuffer(found.buffers()[1], np.int64)[tokens.first]
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends), found.buffers()[2]])


def piece_bytes(pieces: SentencePieceProcessor) -> list[bytes]:
    """The bytes of each piece: a low block stands for a space, and some pieces for a single byte."""
    names = (pieces.id_to_piece(i) for i in range(pieces.get_piece_size()))
    return [bytes([int(name[3:5], 16)]) if pieces.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)]


def windows(a: Tokens, b: Tokens, a_spelling: Spelling, b_spelling: Spelling) -> tuple[pa.Array, np.ndarray]:
    """The id tuples between anchors, each as the 32-bit ids of both sides with -1 between them, and each text's first window."""
    a_size, b_size = a_spelling.size[a.ids], b_spelling.size[b.ids]
    a_start, b_start = np.cumsum(a_size) - a_size, np.cumsum(b_size) - b_size
    from_a, from_b = np.flatnonzero(a_spelling.spaced[a.ids]), np.flatnonzero(b_spelling.spaced[b.ids])
    from_a, from_b = (from_a[np.isin(a_start[from_a], b_start[from_b], assume_unique=True)],
                      from_b[np.isin(b_start[from_b], a_start[from_a], assume_unique=True)])
    n_a, n_b = np.diff(from_a, append=len(a.ids)), np.diff(from_b, append=len(b.ids))
    number = np.arange(len(from_a))
    flat = np.full(len(a.ids) + len(b.ids) + len(from_a), -1, np.int32)
    flat[np.arange(len(a.ids)) + np.repeat(from_b + number, n_a)] = a.ids
    flat[np.arange(len(b.ids)) + np.repeat(from_a + n_a + number + 1, n_b)] = b.ids
    ends = np.append(from_a + from_b + number, len(flat)) * flat.itemsize
    found = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(from_a), [None, pa.py_buffer(ends), pa.py_buffer(flat)])
    return found, np.searchsorted(from_a, a.first)


class Alignments(NamedTuple):
    """For each of several windows: its groups written out, their number, and its links.

    ``pairs`` has the linked ids of all windows in a row, the A id in the upper half.
    """

    text: pa.Array
    n_groups: np.ndarray
    n_links: np.ndarray
    pairs: np.ndarray


def _places(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where items go if lists of ``first`` and of ``second`` items take turns."""
    return (np.arange(first.sum()) + np.repeat(np.cumsum(second) - second, first),
            np.arange(second.sum()) + np.repeat(np.cumsum(first), second))


def aligned(found: pa.Array, a_spelling: Spelling, b_spelling: Spelling, labels: pa.Array) -> Alignments:
    """Groups and links of windows as :func:`windows` gives them; ``labels`` are those of :func:`id_labels`."""
    offsets = np.frombuffer(found.buffers()[1], np.int64)[found.offset:found.offset + len(found) + 1] // 4
    flat = np.frombuffer(found.buffers()[2] or b"", np.int32)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    gap = np.flatnonzero(flat == -1)
    left = np.arange(len(flat)) < np.repeat(gap, np.diff(offsets))
    a, b = flat[left].astype(np.int64), flat[~left & (flat >= 0)].astype(np.int64)
    a_first, b_first = (np.append(0, np.cumsum(n)) for n in (gap - offsets[:-1], offsets[1:] - gap - 1))
    # both sides of all windows put together spell the same bytes, so one running sum serves for all
    a_end, b_end = np.cumsum(a_spelling.size[a]), np.cumsum(b_spelling.size[b])
    a_last, b_last = np.isin(a_end, b_end, assume_unique=True), np.isin(b_end, a_end, assume_unique=True)
    ends = np.flatnonzero(a_last), np.flatnonzero(b_last)
    n_a, n_b = np.diff(ends[0], prepend=-1), np.diff(ends[1], prepend=-1)
    group = np.searchsorted(ends[0], a_first)

    written = np.empty(len(a) + len(b), np.int64)
    at_a, at_b = _places(n_a, n_b)
    n_ids = len(a_spelling.size)
    written[at_a] = a + a_last * n_ids
    written[at_b] = 2 * n_ids + b + b_last * len(b_spelling.size)
    spelled = labels.take(pa.array(written))
    text_ends = np.frombuffer(spelled.buffers()[1], np.int64)[a_first + b_first]
    text = pa.LargeStringArray.from_buffers(len(found), pa.py_buffer(text_ends), spelled.buffers()[2])

    size = n_a * n_b
    nth, across = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size), np.repeat(n_b, size)
    pairs = (a[np.repeat(ends[0] - n_a + 1, size) + nth // across] << 32) | b[np.repeat(ends[1] - n_b + 1, size) + nth % across]
    return Alignments(text, np.diff(group), np.diff(np.append(0, np.cumsum(size))[group]), pairs)


def id_labels(a_spelling: Spelling, b_spelling: Spelling) -> pa.Array:
    """Every A id with a comma, then with a bar for the last one of a group, and every B id with a comma or semicolon."""
    sides = ((len(a_spelling.size), ",|"), (len(b_spelling.size), ",;"))
    return pa.array([f"{i}{mark}" for n, marks in sides for mark in marks for i in range(n)], pa.large_string())


def _chunks(batches: Iterator[pa.RecordBatch], vocabulary: bpe.Vocabulary, model: bytes) -> Iterator[pa.RecordBatch]:
    """A row for each text, with its distinct links as places among the chunk's pairs, and one for each chunk with its pairs."""
    pieces = SentencePieceProcessor(model_proto=model)
    a_spelling, b_spelling = Spelling(vocabulary.tokens), Spelling(piece_bytes(pieces))
    labels = id_labels(a_spelling, b_spelling)
    for number, batch in enumerate(tx.slices(batches, size=CHUNK_BYTES)):
        texts = batch.column("text").cast(pa.large_string()).fill_null("")
        spaced = pc.binary_join_element_wise(pa.scalar("", texts.type), texts, pa.scalar(" ", texts.type))
        words, first = bpe.split(spaced, vocabulary, special=False)
        words = words.dictionary_encode()
        ids = bpe.merged_words(words.dictionary, vocabulary).take(words.indices)
        a = Tokens(ids.flatten().to_numpy(), np.append(0, np.cumsum(ids.value_lengths().to_numpy()))[first])
        lists = [pieces.encode(text, num_threads=1) for text in texts.to_pylist()]
        b = Tokens(np.concatenate([np.empty(0, np.int64), *lists]).astype(np.int64), np.append(0, np.cumsum([len(x) for x in lists])))
        spaced = spaced.cast(pa.large_binary())
        same = pc.and_(pc.equal(a_spelling.texts(a), spaced), pc.equal(b_spelling.texts(b), spaced))
        sound = same.to_numpy(zero_copy_only=False) & (pc.binary_length(texts).to_numpy() > 0)
        a, b = a.of(sound), b.of(sound)

        found, first = windows(a, b, a_spelling, b_spelling)
        found = found.dictionary_encode()
        distinct = aligned(found.dictionary, a_spelling, b_spelling, labels)
        at = found.indices.to_numpy()
        pairs, place = np.unique(distinct.pairs, return_inverse=True)
        text_of = np.repeat(np.arange(len(first) - 1), np.diff(first))
        link = tx.lists(place, distinct.n_links).take(found.indices).flatten().to_numpy()
        link, times = np.unique(np.repeat(text_of, distinct.n_links[at]) * max(1, len(pairs)) + link, return_counts=True)
        text_of_link, link = np.divmod(link, max(1, len(pairs)))

        spelled = distinct.text.take(found.indices)
        data = (spelled.buffers()[2] or pa.py_buffer(b"")).to_pybytes()
        ends = np.frombuffer(spelled.buffers()[1], np.int64)[first].tolist()
        digests = np.full(len(batch), "", object)
        digests[sound] = [hashlib.sha256(data[x:y - 1]).hexdigest() for x, y in zip(ends, ends[1:], strict=False)]

        def total(values: np.ndarray) -> np.ndarray:
            """Sums over the windows of each text, 0 for texts without tokens."""
            out = np.zeros(len(batch), np.int64)
            out[sound] = np.diff(np.append(0, np.cumsum(values))[first])
            return out

        sizes = np.zeros(len(batch), np.int64)
        sizes[sound] = np.bincount(text_of_link, minlength=len(first) - 1)
        figures = {"n_a": np.zeros(len(batch), np.int64), "n_b": np.zeros(len(batch), np.int64),
                   "n_groups": total(distinct.n_groups[at]), "n_links": total(distinct.n_links[at])}
        figures["n_a"][sound], figures["n_b"][sound] = np.diff(a.first), np.diff(b.first)
        chunk = TaskContext.get().partitionId() << 32 | number
        nothing = pa.nulls(len(batch), pa.list_(pa.int64()))
        rows = {"chunk": pa.array(np.full(len(batch), chunk)), "id": batch.column("id"), **{k: pa.array(v) for k, v in figures.items()},
                "groups_sha256": pa.array(digests, pa.string()), "link": tx.lists(link.astype(np.int32), sizes),
                "times": tx.lists(times.astype(np.int32), sizes), "pairs": nothing, "documents": nothing}
        yield pa.record_batch(rows)
        shared = {"chunk": pa.array([chunk]), "pairs": tx.lists(pairs, [len(pairs)]),
                  "documents": tx.lists(np.bincount(link, minlength=len(pairs)), [len(pairs)])}
        yield pa.record_batch({k: shared.get(k, pa.nulls(1, v.type)) for k, v in rows.items()})


def _summed(texts: pa.Table, counts: pa.Table) -> pa.Table:
    """Counts of the links of each text of one chunk, from the counts of the chunk's pairs."""
    texts = texts.combine_chunks()
    place = counts.column("link").to_numpy()
    link, times = (texts.column(c).combine_chunks() for c in ("link", "times"))
    ends = np.append(0, np.cumsum(link.value_lengths().to_numpy()))
    for name in ("n_best", "count_sum"):
        value = np.zeros(len(place), np.int64)
        value[place] = counts.column(name).to_numpy()
        sums = np.append(0, np.cumsum(value[link.flatten().to_numpy()] * times.flatten().to_numpy()))
        texts = texts.append_column(name, pa.array(np.diff(sums[ends])))
    return texts.select(["id", *_FIGURES, "n_best", "count_sum", "groups_sha256"])


def align(spark: SparkSession, documents: DataFrame, bpe_path: str | None = None, pieces_path: str | None = None,
          id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """How the tokens of a byte-level BPE (A) and of a sentencepiece model (B) lie over each document.

    Both encode the text with a space before it; special strings in it are plain text.  Returned
    are the id, the numbers of tokens (``n_a``, ``n_b``), of groups and of links, and

    * ``n_best``: links to the B id, or one of several, that the A id is linked to in most documents,
    * ``count_sum``: over all links, in how many documents the id pair is linked,
    * ``groups_sha256``: a digest of the groups, ``a1,a2|b1;a3|b2,b3`` with decimal ids.

    A null or empty text, or one that the tokens don't give back byte for byte, has no tokens,
    zeros and an empty digest.  The paths are by default ``byte_bpe_50k.json`` and
    ``piece_bpe_32k.model`` in the folder named by TOKENIZER_DIR.
    """
    vocabulary = spark.sparkContext.broadcast(bpe.load(bpe_path))
    with open(pieces_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = spark.sparkContext.broadcast(file.read())
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    key = texts.schema["id"].dataType.simpleString()
    figures = ", ".join(f"{name} long" for name in _FIGURES)
    table = materialize(spark, texts.mapInArrow(
        lambda batches: _chunks(batches, vocabulary.value, model.value),
        f"chunk long, id {key}, {figures}, groups_sha256 string, link array<int>, times array<int>, "
        "pairs array<long>, documents array<long>"), "alignment")

    pairs = table.where("pairs IS NOT NULL").select("chunk", F.posexplode(F.arrays_zip("pairs", "documents")).alias("link", "of"))
    counts = pairs.groupBy(F.col("of.pairs").alias("pair")).agg(F.sum("of.documents").alias("count_sum"))
    most = F.max("count_sum").over(Window.partitionBy(F.shiftright("pair", 32)))
    counts = counts.withColumn("n_best", (F.col("count_sum") == most).cast("long"))
    counts = pairs.join(counts, F.col("of.pairs") == F.col("pair")).select(F.col("chunk").alias("of_chunk"), "link", "n_best", "count_sum")
    return (table.where("pairs IS NULL").drop("pairs", "documents").groupBy("chunk").cogroup(counts.groupBy("of_chunk"))
            .applyInArrow(_summed, f"id {key}, {figures}, n_best long, count_sum long, groups_sha256 string")
            .withColumnRenamed("id", id_column))


def document_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Alignment of two public tokenizers over all documents."""
    return align(spark, spark.read.parquet(f"{sf_dir}/documents.parquet"))
