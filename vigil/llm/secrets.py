"""Secrets in texts: credentials by pattern, random strings by their tokens.

A byte-pair vocabulary packs ordinary words and names into few tokens; a random
string falls apart into short ones.  Long strings with fewer characters per token
than a threshold are therefore reported too, unless they are known digests (MD5,
SHA-1, SHA-256 and so on in hexadecimal) or UUIDs.  Names made of words need no rule
of their own: they pack well.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm import text as tx

KINDS = ("assign", "access", "hex")
#: Only runs of the least length are looked for where shorter matches fail anyway; the look-behind keeps runs whole.
ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
LONG = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")

DIGEST_LENGTHS = (32, 40, 56, 64, 96, 128)
UUID = re.compile(r"[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}", re.I)
#: How a text is split before its parts are encoded, as the vocabulary expects it.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """``start, kind, end`` of credentials assigned, access keys and long hexadecimal strings."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end() - m.start(1) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    return sorted(found + [(m.start(), 2, m.end()) for m in HEX.finditer(text)])


def is_identifier(value: str) -> bool:
    """Digests and UUIDs: random, but nothing that grants access."""
    return bool(re.fullmatch(r"[0-9a-f]+|[0-9A-F]+", value) and len(value) in DIGEST_LENGTHS or UUID.fullmatch(value))


def random_strings(text: str, encoding: tiktoken.Encoding, least: float) -> Iterator[tuple[int, int]]:
    """Long strings with fewer than ``least`` characters per token."""
    for m in LONG.finditer(text):
        if not is_identifier(m[0]):
            # parts of bounded length: encoding time grows with the square of a part's length
            tokens = sum(len(encoding.encode_ordinary(m[0][k:k + 256])) for k in range(0, len(m[0]), 256))
            if len(m[0]) < least * tokens:
                yield m.start(), m.end()


def vocabulary(path: str | None = None) -> dict[bytes, int]:
    """Token ranks from a file; by default ``byte_bpe_50k.tiktoken`` in the folder named by TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def find(spark: SparkSession, documents: DataFrame, vocabulary_path: str | None = None,
         characters_per_token: float = 2.2, id_column: str = "doc_id") -> DataFrame:
    """The id of every document and its ``spans``, by start and kind.

    A span has ``start`` and ``end`` (code points, end exclusive) and ``kind``: ``assign``,
    ``access``, ``hex``, or ``random`` for a random string that none of these covers.  A
    null or empty text has none.
    """
    ranks = spark.sparkContext.broadcast(vocabulary(vocabulary_path))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("secrets", pat_str=PATTERN, mergeable_ranks=ranks.value, special_tokens={})
        for batch in tx.slices(batches):
            rows = []
            for text in batch.column("text").to_pylist():
                spans = base_spans(text or "")
                more = [(a, len(KINDS), b) for a, b in random_strings(text or "", encoding, characters_per_token)
                        if not any(start < b and a < end for start, _, end in spans)]
                rows.append([{"start": a, "end": b, "kind": (*KINDS, "random")[k]} for a, k, b in sorted(spans + more)])
            kind = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32(), "kind": pa.string()}))
            yield pa.record_batch({"id": batch.column("id"), "spans": pa.array(rows, kind)})

    return documents.select(F.col(id_column).alias("id"), "text").mapInArrow(
        scan, "id long, spans array<struct<start:int,end:int,kind:string>>").withColumnRenamed("id", id_column)


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the spans found by pattern, and all spans."""
    found = find(spark, spark.read.parquet(f"{sf_dir}/documents.parquet"))
    joined = lambda spans: F.expr(f"concat_ws(',', transform({spans}, x -> concat(x.kind, ':', x.start, ':', x.end)))")
    return found.select(
        "doc_id", *(F.expr(f"size(filter(spans, x -> x.kind = '{k}'))").cast("long").alias(f"n_{k}") for k in KINDS),
        F.sha2(joined("filter(spans, x -> x.kind <> 'random')"), 256).alias("base_sha256"), joined("spans").alias("spans"))
