"""Byte-level BPE: texts to token ids and back, with a lexicon of whole words.

A text is split into words (with the space before them), and every word is encoded for
itself.  Most words of a corpus are frequent ones, so these are encoded once:

1. All words of the corpus are counted.  Those that make up a given share of it, which
   bounds their number, go into a *lexicon*.
2. The lexicon is a minimal acyclic automaton over bytes: words share their beginnings
   and their ends.  Numbers on its arcs add up to a word's place in the list of ids.
   It is written to one file that Spark hands to all executors; their Python workers
   map it into memory, so they share one copy.
3. Words outside the lexicon are merged pair by pair, as the vocabulary's merges say, many
   words at a time.

What a word is encoded to never depends on the lexicon, only how fast.
"""

from __future__ import annotations

import heapq
import io
import json
import os
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from tokenizers import Regex, pre_tokenizers

from vigil.llm import text as tx
from vigil.session import new_work_dir

#: A word belongs in the lexicon if it makes up this share of all words, so it has 2 million words at most.
LEXICON_SHARE = 5e-7
#: Words a task counts before it hands them on.
HELD_WORDS = 1 << 17
#: Bytes of text that a task works on at a time, and rows that it decodes.
PART_BYTES = 1 << 21
DECODED_ROWS = 512
#: Words of more bytes are merged one by one, with a queue.
LONG_WORD = 256
#: Letters that follow an apostrophe as one word.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
#: Where a longer text may be cut without a change to its words.
SAFE_CUT = re.compile(rb"(?<=[a-z])(?= [a-z])")
OTHER, LETTER, NUMBER, SPACE = range(4)


class Vocabulary(NamedTuple):
    """A tokenizer file's content.

    Bytes of each id; rank and result of merges by pair of ids; special strings; the class of
    each code point; the id of each single byte; and the merges once more as arrays, sorted
    by :func:`_pair`.
    """

    tokens: list[bytes]
    merges: dict[tuple[int, int], tuple[int, int]]
    special: dict[bytes, int]
    classes: np.ndarray
    letters: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    results: np.ndarray


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


def character_classes() -> np.ndarray:
    """Whether each code point is a letter, a number, white space or something else, as the tokenizers library sees it."""
    surrogates = range(0xD800, 0xE000)
    points = np.array([c for c in range(0x110000) if c not in surrogates])
    everything = "".join(map(chr, points))
    classes = np.full(0x110000, OTHER, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        between = pre_tokenizers.Split(Regex(pattern), "removed").pre_tokenize_str(everything)
        inside = np.ones(len(points), bool)
        for _, (start, end) in between:
            inside[start:end] = False
        classes[points[inside]] = kind
    return classes


def tokenizer_file(path: str | None = None) -> str:
    """``path``, or ``byte_bpe_50k.json`` in the folder named by TOKENIZER_DIR."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _content(path: str | None) -> dict:
    with open(tokenizer_file(path), encoding="utf-8") as file:
        return json.load(file)


def token_bytes(content: dict) -> list[bytes]:
    """The bytes that each token id stands for."""
    letters, vocab = byte_letters(), content["model"]["vocab"]
    special = {t["id"]: t["content"].encode() for t in content["added_tokens"]}
    tokens = {i: bytes(letters[c] for c in token) for token, i in vocab.items()} | special
    return [tokens.get(i, b"") for i in range(1 + max(tokens))]


def load(path: str | None = None) -> Vocabulary:
    """Read a byte-level BPE tokenizer in the JSON form of the tokenizers library."""
    content = _content(path)
    vocab = content["model"]["vocab"]
    pairs = (pair if isinstance(pair, list) else pair.split(" ") for pair in content["model"]["merges"])
    merges = {(vocab[a], vocab[b]): (rank, vocab[a + b]) for rank, (a, b) in enumerate(pairs)}
    special = {t["content"].encode(): t["id"] for t in content["added_tokens"]}
    tokens = token_bytes(content)
    single = {token: i for i, token in enumerate(tokens) if len(token) == 1}
    table = np.array([(_pair(a, b), rank, result) for (a, b), (rank, result) in merges.items()], np.int64).reshape(-1, 3)
    table = table[np.argsort(table[:, 0])]
    return Vocabulary(tokens, merges, special, character_classes(), np.array([single[bytes([b])] for b in range(256)]),
                      *np.ascontiguousarray(table.T))


def _pair(a, b):
    return a * (1 << 32) + b


def word_starts(points: np.ndarray, begins: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Marks the first character of each word; ``begins`` marks the first characters of separate texts.

    A word is a run of letters, of numbers or of other characters with the one space before
    it, or the white space that is left.  A few endings after an apostrophe are words too.
    """
    kind = classes[points]
    start = begins.copy()
    start[1:] |= kind[1:] != kind[:-1]
    blank = kind == SPACE
    last = np.flatnonzero(blank[:-1] & ~blank[1:] & ~begins[1:])
    start[last] = True
    start[last[points[last] == ord(" ")] + 1] = False
    quote = np.flatnonzero(points == ord("'"))
    quote = quote[start[quote]]
    for ending in CONTRACTIONS:
        end = quote + len(ending)
        at = quote[end < len(points)]
        for k, letter in enumerate(ending, 1):
            at = at[(points[at + k] == ord(letter)) & ~begins[at + k]]
        start[at + 1] = False
        after = at + len(ending) + 1
        start[after[after < len(points)]] = True
    return start


def _cuts(data: bytes) -> Iterator[tuple[int, int]]:
    """Parts of ``data`` of about the size of a slice that together have the same words."""
    at = 0
    while at < len(data):
        found = SAFE_CUT.search(data, at + PART_BYTES) if len(data) - at > 2 * PART_BYTES else None
        end = found.start() if found else len(data)
        yield at, end
        at = end


def split(texts: pa.Array, vocabulary: Vocabulary, special: bool = True) -> tuple[pa.Array, np.ndarray]:
    """The words of all ``texts`` in one array, and the place in it where each text begins.

    The words put together are the text.  With ``special``, the vocabulary's special strings
    are words of their own wherever they stand.  A null text has no words.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = (texts.buffers()[2] or pa.py_buffer(b""))[offsets[0]:offsets[-1]].to_pybytes()
    offsets = offsets - offsets[0]
    edges, inner = [offsets[:-1]], []
    if special and vocabulary.special:
        for m in re.finditer(b"|".join(map(re.escape, sorted(vocabulary.special, key=len, reverse=True))), data):
            if np.searchsorted(offsets, m.start(), "right") == np.searchsorted(offsets, m.end(), "left"):
                edges.append(np.array([m.start(), m.end()]))
                inner.append(m.span())
    edges = np.unique(np.concatenate(edges))
    starts = []
    for a, b in _cuts(data):
        part = data[a:b]
        points = np.frombuffer(part.decode().encode("utf-32-le"), np.uint32)
        place = np.flatnonzero(np.frombuffer(part, np.uint8) & 0xC0 != 0x80)
        begins = np.zeros(len(points), bool)
        begins[0] = True
        begins[np.searchsorted(place, edges[(edges >= a) & (edges < b)] - a)] = True
        starts.append(a + place[word_starts(points, begins, vocabulary.classes)])
    starts = np.concatenate([*starts, np.empty(0, np.int64)])
    for a, b in inner:
        starts = starts[(starts <= a) | (starts >= b)]
    ends = np.append(starts, len(data)).astype(np.int64)
    found = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(data)])
    return found, np.searchsorted(starts, offsets)


def merged_words(words: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Token ids of each word, or of each special string.

    In every round, the earliest merge that fits a word joins its pairs from left to right.
    """
    offsets = np.frombuffer(words.buffers()[1], np.int64)[words.offset:words.offset + len(words) + 1]
    data = np.frombuffer(words.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    length = np.diff(offsets)
    alone = length > LONG_WORD
    alone |= pc.is_in(words, pa.array(list(vocabulary.special), words.type)).to_numpy(zero_copy_only=False)
    word = np.repeat(np.arange(len(words)), length)
    ids, word = vocabulary.letters[data[~alone[word]]], word[~alone[word]]
    done = [(word[:0], ids[:0])]
    for i in np.flatnonzero(alone).tolist():
        text = words[i].as_py()
        found = [vocabulary.special[text]] if text in vocabulary.special else merged(text, vocabulary)
        done.append((np.full(len(found), i), np.array(found)))
    none = len(vocabulary.ranks)
    while len(ids):
        pair = _pair(ids[:-1], ids[1:])
        place = np.minimum(np.searchsorted(vocabulary.pairs, pair), none - 1)
        fits = (vocabulary.pairs[place] == pair) & (word[1:] == word[:-1])
        rank = np.append(np.where(fits, vocabulary.ranks[place], none), none)
        first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
        size = np.diff(first, append=len(word))
        least = np.repeat(np.minimum.reduceat(rank, first), size)
        ended = least == none
        done.append((word[ended], ids[ended]))
        at = np.flatnonzero((rank == least) & ~ended)
        # of pairs that overlap, as in a row of equal letters, every other one joins
        row = np.flatnonzero(np.diff(at, prepend=-2) != 1)
        at = at[(np.arange(len(at)) - np.repeat(row, np.diff(row, append=len(at)))) % 2 == 0]
        ids[at] = vocabulary.results[place[at]]
        stays = ~ended
        stays[at + 1] = False
        ids, word = ids[stays], word[stays]
    word, ids = (np.concatenate(side) for side in zip(*done, strict=True))
    ends = np.append(0, np.cumsum(np.bincount(word, minlength=len(words))))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids[np.argsort(word, kind="stable")], pa.int32()))


def merged(word: bytes, vocabulary: Vocabulary) -> list[int]:
    """Token ids of one word, for which time hardly grows faster than its length."""
    merges = vocabulary.merges
    ids: list[int | None] = vocabulary.letters[list(word)].tolist()
    n = len(ids)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    queue = [(*merges[pair], i, pair) for i, pair in enumerate(zip(ids, ids[1:], strict=False)) if pair in merges]
    heapq.heapify(queue)
    while queue:
        _, token, i, pair = heapq.heappop(queue)
        j = after[i]
        if j == n or (ids[i], ids[j]) != pair:
            continue
        ids[i], ids[j] = token, None
        after[i] = k = after[j]
        if k < n:
            before[k] = i
        for a, b in ((before[i], i), (i, k)):
            if a >= 0 and b < n and (pair := (ids[a], ids[b])) in merges:
                heapq.heappush(queue, (*merges[pair], a, pair))
    return [i for i in ids if i is not None]


class Lexicon(NamedTuple):
    """A minimal acyclic automaton over bytes that numbers its words, and their token ids.

    ``arcs`` holds ``state * 256 + byte`` in order, with the state each leads to and the
    number of words that come before those behind it.
    """

    arcs: np.ndarray
    target: np.ndarray
    skipped: np.ndarray
    final: np.ndarray
    first: np.ndarray
    ids: np.ndarray

    def places(self, words: pa.Array) -> np.ndarray:
        """The number of each of ``words``, or -1 for those that the lexicon lacks."""
        offsets = np.frombuffer(words.buffers()[1], np.int64)[words.offset:words.offset + len(words) + 1]
        data = np.frombuffer(words.buffers()[2], np.uint8) if offsets[-1] else np.empty(0, np.uint8)
        out = np.full(len(words), -1)
        at = np.arange(len(words) if len(self.arcs) else 0)
        state = np.full(len(at), len(self.final) - 1)
        number, k = np.zeros(len(at), np.int64), 0
        while len(at):
            ended = offsets[at] + k == offsets[at + 1]
            known = ended & (self.final[state] > 0)
            out[at[known]] = number[known]
            at, state, number = at[~ended], state[~ended], number[~ended]
            step = state * 256 + data[offsets[at] + k]
            arc = np.minimum(np.searchsorted(self.arcs, step), len(self.arcs) - 1)
            on = self.arcs[arc] == step
            at, state, number = at[on], self.target[arc[on]], number[on] + self.skipped[arc[on]]
            k += 1
        return out


def compiled(entries: Iterable[tuple[bytes, list[int]]]) -> Lexicon:
    """The lexicon of ``entries``, distinct words sorted by their bytes, with their token ids.

    States with equal continuations are one.  They are found as soon as the next word shows
    that nothing more will be added to them, so the whole tree of words never exists.
    """
    known: dict[tuple, int] = {}
    arcs, targets, skipped, final, behind = [], [], [], [], []

    def closed(state: list) -> int:
        """The number of the state with this mark of a word's end and these arcs."""
        key = tuple(state)
        if key not in known:
            known[key] = number = len(final)
            final.append(state[0])
            total = state[0]
            for byte, target in state[1:]:
                arcs.append(number * 256 + byte)
                targets.append(target)
                skipped.append(total)
                total += behind[target]
            behind.append(total)
        return known[key]

    last, path, ids, sizes = b"", [[0]], [], []
    for word, tokens in entries:
        same = len(os.path.commonprefix([last, word]))
        for k in range(len(last), same, -1):
            target = closed(path.pop())
            path[-1].append((last[k - 1], target))
        path += [[0] for _ in word[same:]]
        path[-1][0] = 1
        last = word
        ids += tokens
        sizes.append(len(tokens))
    for k in range(len(last), 0, -1):
        target = closed(path.pop())
        path[-1].append((last[k - 1], target))
    closed(path[0])
    return Lexicon(*(np.array(x, np.int64) for x in (arcs, targets, skipped, final, np.cumsum([0, *sizes]), ids)))


def packed(lexicon: Lexicon) -> bytes:
    """The lexicon as one NumPy file: the length of each array, then the arrays."""
    file = io.BytesIO()
    np.save(file, np.concatenate([[len(x) for x in lexicon], *lexicon]).astype(np.int64))
    return file.getvalue()


def mapped(path: str) -> Lexicon:
    """A packed lexicon, mapped into memory rather than read."""
    flat = np.load(path, mmap_mode="r")
    n = len(Lexicon._fields)
    return Lexicon(*np.split(flat[n:], np.cumsum(flat[:n])[:-1]))


def _counted(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    found: Counter[bytes] = Counter()

    def flushed() -> pa.RecordBatch:
        out = pa.record_batch({"word": pa.array(list(found), pa.binary()), "n": pa.array(list(found.values()), pa.int64())})
        found.clear()
        return out

    for batch in tx.slices(batches, size=PART_BYTES):
        counts = split(batch.column("text"), vocabulary)[0].value_counts()
        for word, n in zip(counts.field(0).to_pylist(), counts.field(1).to_pylist(), strict=True):
            found[word] += n
        if len(found) > HELD_WORDS:
            yield flushed()
    yield flushed()


def share_lexicon(spark: SparkSession, texts: DataFrame, vocabulary: Vocabulary, shared, least: float) -> str:
    """Write the lexicon of the words that make up ``least`` of all words of ``texts``; return its file's name."""
    counts = (texts.mapInArrow(lambda batches: _counted(batches, shared.value), "word binary, n long")
              .groupBy("word").agg(F.sum("n").alias("n")).where("n > 1"))
    path = new_work_dir(spark, "bpe")
    counts.write.parquet(path + "/words")
    counts = spark.read.parquet(path + "/words")
    total = counts.agg(F.sum("n")).first()[0] or 0
    words = sorted(bytes(r.word) for r in counts.where(F.col("n") >= least * total).select("word").collect())
    lexicon = compiled(zip(words, merged_words(pa.array(words, pa.large_binary()), vocabulary).to_pylist(), strict=True))
    name = f"lexicon-{path.rsplit('/', 1)[1]}.npy"
    # Spark fetches it for every executor, also for those that start later
    file = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/{name}")
    out = file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(file)
    out.write(packed(lexicon))
    out.close()
    spark.sparkContext.addFile(f"{path}/{name}")
    return name


def word_ids(words: pa.Array, lexicon: Lexicon, vocabulary: Vocabulary) -> pa.ListArray:
    """The token ids of each word, from the lexicon or else merged."""
    place = lexicon.places(words)
    unseen = np.flatnonzero(place < 0)
    known = pa.ListArray.from_arrays(pa.array(lexicon.first, pa.int32()), pa.array(lexicon.ids, pa.int32()))
    place[unseen] = len(known) + np.arange(len(unseen))
    return pa.concat_arrays([known, merged_words(words.take(pa.array(unseen)), vocabulary)]).take(pa.array(place))


def _spelled(batches: Iterator[pa.RecordBatch], tokens: list[bytes]) -> Iterator[pa.RecordBatch]:
    """``batches`` with ``decoded``, the text of the ids in column ``ids``."""
    spelling = pa.array(tokens, pa.large_binary())
    for whole in batches:
        for batch in (whole.slice(k, DECODED_ROWS) for k in range(0, len(whole), DECODED_ROWS)):
            ids = batch.column("ids")
            taken = spelling.take(ids.flatten())
            data = (taken.buffers()[2] or pa.py_buffer(b"")).to_pybytes()
            ends = np.append(0, np.cumsum(ids.value_lengths().fill_null(0).to_numpy()))
            at = np.frombuffer(taken.buffers()[1], np.int64)[ends].tolist()
            texts = [data[a:b].decode(errors="replace") for a, b in zip(at, at[1:], strict=False)]
            yield pa.record_batch([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, "decoded"])


def encode(spark: SparkSession, documents: DataFrame, tokenizer_path: str | None = None, special: bool = True,
           decoded: bool = False, lexicon_share: float = LEXICON_SHARE, id_column: str = "doc_id",
           text_column: str = "text") -> DataFrame:
    """The id of every document and ``ids``, its token ids.

    They are those that the tokenizers library gives for the file at ``tokenizer_path`` (by
    default ``byte_bpe_50k.json`` in the folder named by TOKENIZER_DIR).  With ``special``, the
    file's special strings get their own ids where a text holds them.  With ``decoded``, the text
    that the ids decode to comes too, as from :func:`decode`.  A null or empty text has no tokens.
    """
    vocabulary = load(tokenizer_path)
    shared = spark.sparkContext.broadcast(vocabulary)
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    name = share_lexicon(spark, texts.select("text"), vocabulary, shared, lexicon_share)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, vocabulary = mapped(SparkFiles.get(name)), shared.value
        for batch in tx.slices(batches, size=PART_BYTES):
            words, first = split(batch.column("text"), vocabulary, special)
            distinct = words.dictionary_encode()
            ids = word_ids(distinct.dictionary, lexicon, vocabulary).take(distinct.indices)
            ends = np.append(0, np.cumsum(ids.value_lengths().to_numpy()))[first]
            yield pa.record_batch({"id": batch.column("id"), "ids": pa.ListArray.from_arrays(
                pa.array(ends, pa.int32()), ids.flatten())})

    key = texts.schema["id"].dataType.simpleString()
    if decoded:
        found = texts.mapInArrow(lambda batches: _spelled(encoded(batches), shared.value.tokens), f"id {key}, ids array<int>, decoded string")
    else:
        found = texts.mapInArrow(encoded, f"id {key}, ids array<int>")
    return found.withColumnRenamed("id", id_column)


def decode(spark: SparkSession, encoded: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """``encoded`` with ``decoded``, the text of its token ids (column ``ids``); no ids give an empty text.

    Special tokens are written out.  Bytes that are no UTF-8 become replacement characters.  A
    column ``decoded`` that is there already makes way.
    """
    tokens = spark.sparkContext.broadcast(token_bytes(_content(tokenizer_path)))
    encoded = encoded.drop("decoded")
    return encoded.mapInArrow(lambda batches: _spelled(batches, tokens.value),
                              StructType([*encoded.schema.fields, StructField("decoded", StringType())]))


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's number of tokens, with digests of their ids and of the text they decode to."""
    texts = encode(spark, spark.read.parquet(f"{sf_dir}/documents.parquet"), decoded=True)
    return texts.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
