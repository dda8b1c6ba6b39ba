"""Near-duplicate documents by b-bit MinHash.

A document stands for its set of shingles (runs of words).  One pass over the
texts keeps a short sketch of every set.  Documents with equal sets form one
class, and only the classes' first documents go on:

1. *Bands.*  Groups of minima are hashed to buckets; documents that share a
   bucket are candidates.  With 42 bands of 6 minima, a pair of similarity 0.8
   misses every bucket with probability 3e-6.
2. *b-bit signatures.*  The low two bits of all 256 minima, packed in bit
   planes, estimate the similarity of a candidate pair by bit counts.  Two
   unrelated minima agree in their low bits one time in four; the estimate is
   corrected for that.  Pairs five standard errors below the threshold go.
3. *Confirmation* of what is left on the full sets.

Only the connected components matter, so a bucket's documents are not paired
with one another.  Each is compared with one leader of its bucket, components
are merged, and another round follows for buckets that still hold several
components.  What then remains apart goes through an exact join on rare shingles,
so no link between different components is lost, and a group of copies costs a
few comparisons for each document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from vigil.llm import text as tx
from vigil.operators.graph import connected_components
from vigil.session import ensure_checkpoint_dir, materialize

BANDS, ROWS = 42, 6
MINIMA = 256
#: Low bits kept of each minimum.
BITS = 2
#: Rounds in which a document meets one leader a bucket, before the exact join of the rest.
LEADER_ROUNDS = 2
#: Numbers the rows of a table, whatever their ids.
ROW = "_near_duplicates_row"


def shingle_sets(w: tx.Words, length: int) -> Iterator[np.ndarray]:
    """The sorted set of shingle hashes of each text: a shorter text is one shingle."""
    hashes, at = tx.runs(w, length)
    first = np.searchsorted(at, w.first)
    for i in range(len(first) - 1):
        if first[i] < first[i + 1]:
            yield np.unique(hashes[first[i]:first[i + 1]])
        else:
            rest = w.hash[w.first[i]:w.first[i + 1]]
            yield tx.runs(w._replace(first=np.array([0, len(rest)]), hash=rest), len(rest))[0] \
                if len(rest) else rest


def minima(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The least value of the set under each of the random orders."""
    low = np.full(len(factors), 0xFFFFFFFF, np.uint32)
    narrow = (shingles >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(narrow), 512):
        np.minimum(low, (narrow[i:i + 512, None] * factors).min(axis=0), out=low)
    return low


def random_orders() -> np.ndarray:
    """Odd factors; multiplied by one of them, modulo 2**32, shingle hashes take a new order."""
    return (tx.mix(np.arange(1, MINIMA + 1, dtype=np.uint64) * tx.ODD) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def bit_planes(low: np.ndarray) -> list[np.ndarray]:
    """The low bits of the minima, packed bit by bit.

    An odd factor leaves the lowest bit of a number as it was, so the minima are hashed first.
    """
    mixed = tx.mix(low.astype(np.uint64) * tx.ODD + np.arange(MINIMA, dtype=np.uint64))
    return [np.packbits((mixed >> np.uint64(k) & np.uint64(1)).astype(np.uint8)).view(np.int64) for k in range(BITS)]


def _sketches(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    factors = random_orders()
    band = np.arange(1, BANDS + 1, dtype=np.uint64) * tx.ODD
    for batch in tx.slices(batches):
        sizes, digests, buckets, planes = [], [], [], []
        for s in shingle_sets(tx.words(batch.column("text")), length):
            sizes.append(len(s))
            digests.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None)
            if len(s):
                low = minima(s, factors)
                key = band.copy()
                for column in low[:BANDS * ROWS].reshape(BANDS, ROWS).T:
                    key = tx.mix(key * tx.ODD + column)
                buckets.append(key.view(np.int64))
                planes += bit_planes(low)
        full = np.array(sizes) > 0
        yield pa.record_batch({
            "id": batch.column("id"), "n_shingles": pa.array(sizes, pa.int64()),
            "digest": pa.array(digests, pa.binary()),
            "buckets": tx.lists(np.concatenate([*buckets, np.empty(0, np.int64)]), full * BANDS),
            "signature": tx.lists(np.concatenate([*planes, np.empty(0, np.int64)]), full * (BITS * MINIMA // 64)),
        })


def _sets(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in tx.slices(batches):
        sets = list(shingle_sets(tx.words(batch.column("text")), length))
        yield pa.record_batch({
            "id": batch.column("id"),
            "shingles": tx.lists(np.concatenate(sets).view(np.int64), [len(s) for s in sets])})


def estimated_similarity(a: str, b: str) -> str:
    """SQL for the similarity of two signatures, corrected for chance agreement of the low bits."""
    words = MINIMA // 64
    differ = " + ".join(
        "bit_count(" + " | ".join(f"({a}[{k * words + i}] ^ {b}[{k * words + i}])" for k in range(BITS)) + ")"
        for i in range(words))
    chance = 0.5 ** BITS
    return f"((1 - ({differ}) / {MINIMA}D - {chance}D) / {1 - chance}D)"


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(u, v)`` whose full sets reach the threshold."""
    a = sets.select(F.col("id").alias("u"), F.col("shingles").alias("a"))
    b = sets.select(F.col("id").alias("v"), F.col("shingles").alias("b"))
    both = F.size(F.array_intersect("a", "b"))
    return (pairs.join(b, "v").join(a, "u")
            .where(100 * both >= percent * (F.size("a") + F.size("b") - both)).select("u", "v"))


def _rest_pairs(rest: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(u, v)`` of different components of ``rest`` (``id, c``) that can reach the threshold.

    Shingles are ordered by rarity.  Linked sets share one within their rarest
    fifth (for 80 percent), early enough for what follows it to make up the overlap.
    A copy edited too much for a link begins with the shingles of its own edits,
    so it meets few others.  The largest component of a shingle is only searched in,
    never paired with itself.
    """
    tokens = rest.join(sets, "id").select("id", "c", F.size("shingles").alias("n"), F.explode("shingles").alias("token"))
    use = tokens.groupBy("token").agg(F.count("*").alias("uses"), F.mode("c").alias("largest"),
                                      (F.min("c") < F.max("c")).alias("mixed"))
    place = F.row_number().over(Window.partitionBy("id").orderBy("uses", "token"))
    early = (tokens.join(use, "token").withColumn("at", place)
             .where((100 * (F.col("at") - 1) <= (100 - percent) * F.col("n")) & F.col("mixed")))
    reach = f"{100 + percent} * (1 + least(x.n - x.at, y.n - y.at)) >= {percent} * (x.n + y.n)"
    return (early.where("c <> largest").alias("x").join(early.alias("y"), "token")
            .where(f"x.c <> y.c AND {reach}").select(F.col("x.id").alias("u"), F.col("y.id").alias("v")))


def near_duplicates(spark: SparkSession, documents: DataFrame, id_column: str = "doc_id",
                    text_column: str = "text", shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``id, n_shingles, component_id, kept`` for every document.

    Words are parted by ASCII white space, and ASCII letters count in lower case.
    Two documents are linked when ``100 * shared >= percent * united`` shingles.
    ``component_id`` is the least id that can be reached over links, and ``kept``
    marks the document that has it.  A text of fewer than ``shingle_words`` words is
    one shingle; a null text or one without words has none and links with nothing.
    Rows repeated under one id count as one document; ids are integers, not null.
    """
    ensure_checkpoint_dir(spark)
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    sketches = materialize(spark, texts.mapInArrow(
        lambda batches: _sketches(batches, shingle_words),
        "id long, n_shingles long, digest binary, buckets array<long>, signature array<long>"), "near_duplicates")
    classes = materialize(spark, sketches.where("digest is not null").groupBy("digest").agg(
        F.min("id").alias("class"), F.count("*").alias("copies")), "near_duplicates")

    firsts = sketches.join(classes.select("digest", F.col("class").alias("id")), ["digest", "id"]).dropDuplicates(["id"])
    rows = firsts.select("id", F.explode("buckets").alias("bucket"))
    crowded = rows.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    shared = materialize(spark, rows.join(crowded, "bucket"), "near_duplicates")
    ids = shared.select("id").distinct()
    short = materialize(spark, sketches.select("id", "n_shingles", "signature").join(ids, "id", "left_semi")
                        .dropDuplicates(["id"]), "near_duplicates")
    sets = materialize(spark, texts.join(ids, "id", "left_semi").mapInArrow(
        lambda batches: _sets(batches, shingle_words), "id long, shingles array<long>")
        .dropDuplicates(["id"]), "near_duplicates")

    links = spark.createDataFrame([], "u long, v long")
    component = ids.select("id", F.col("id").alias("c"))
    spread = (percent / 100 * (1 - percent / 100) / MINIMA) ** 0.5 / (1 - 0.5 ** BITS)
    likely = f"100 * least(x.n_shingles, y.n_shingles) >= {percent} * greatest(x.n_shingles, y.n_shingles) " \
             f"AND {estimated_similarity('x.signature', 'y.signature')} >= {percent / 100 - 5 * spread}"
    for turn in range(LEADER_ROUNDS + 1):
        members = shared.join(component, "id")
        apart = members.groupBy("bucket").agg(
            F.min("c").alias("low"), F.max("c").alias("high"),
            F.min_by(F.struct("id", "c"), F.xxhash64("id", "bucket", F.lit(turn)) if turn else F.col("id")).alias("leader")
        ).where("low < high").select("bucket", "leader")
        if turn < LEADER_ROUNDS:
            pairs = members.join(apart, "bucket").where("c <> leader.c").select(F.col("leader.id").alias("u"), F.col("id").alias("v"))
        else:
            rest = members.join(apart.select("bucket"), "bucket").select("id", "c").distinct()
            pairs = _rest_pairs(rest, sets, percent)
        pairs = pairs.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct()
        pairs = (pairs.join(short.alias("x"), F.col("u") == F.col("x.id")).join(short.alias("y"), F.col("v") == F.col("y.id"))
                 .where(likely).select("u", "v"))
        found = materialize(spark, _linked(pairs, sets, percent), "near_duplicates")
        if found.isEmpty():
            continue
        links = links.union(found)
        labels = materialize(spark, connected_components(links), "near_duplicates")
        component = ids.join(labels, F.col("id") == F.col("node"), "left").select("id", F.coalesce("component", "id").alias("c"))

    classes = classes.join(component.where("c <> id"), F.col("class") == F.col("id"), "left").select(
        "digest", F.coalesce("c", "class").alias("component_id"))
    merged = sketches.select("id", "n_shingles", "digest").join(classes, "digest", "left")
    component_id = F.coalesce("component_id", "id")
    return merged.select(F.col("id").alias(id_column), "n_shingles", component_id.alias("component_id"),
                         (F.col("id") == component_id).alias("kept"))


def _numbered(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """``documents`` with a key of their own for rows in the column :data:`ROW`.

    Integer ids that are there once each will do.  Otherwise the rows are numbered, and written
    so that they keep their numbers.
    """
    if isinstance(documents.schema["doc_id"].dataType, IntegralType):
        doubtful = documents.groupBy("doc_id").count().where("doc_id IS NULL OR count > 1")
        if doubtful.isEmpty():
            return documents.withColumn(ROW, F.col("doc_id").cast("long"))
    return materialize(spark, documents.withColumn(ROW, F.monotonically_increasing_id()), "near_duplicates")


def without_near_duplicates(spark: SparkSession, documents: DataFrame, **options) -> DataFrame:
    """One row of ``documents`` (columns ``doc_id`` and ``text``) for each group of near-duplicates.

    Every row counts for itself, so rows repeated under one id, or without an id, are
    near-duplicates like any others.  The row with the least id stays, one without an id
    only if no other has one.  Rows without words all stay.
    """
    rows = _numbered(spark, documents)
    found = materialize(spark, near_duplicates(spark, rows, id_column=ROW, **options).select(ROW, "component_id"), "near_duplicates")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW)).alias("first")
    kept = found.join(rows.select(ROW, "doc_id"), ROW).groupBy("component_id").agg(first).select(f"first.{ROW}")
    return rows.join(found.join(kept, ROW, "left_anti").select(ROW), ROW, "left_anti").select(documents.columns)


def document_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Components of documents that share four fifths of their word pairs."""
    return near_duplicates(spark, spark.read.parquet(f"{sf_dir}/documents.parquet"), shingle_words=2)
