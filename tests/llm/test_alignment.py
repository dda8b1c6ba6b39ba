"""Token alignment against a plain search for common ends."""

from __future__ import annotations

import hashlib
import os
import random
from bisect import bisect_left
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from vigil.llm import alignment, bpe

FIGURES = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    return a, b, bpe.load().tokens, alignment.piece_bytes(b)


def _groups(text, tokenizers):
    """Groups of ids between common ends, or none if the tokens don't spell the text."""
    a, b, a_bytes, b_bytes = tokenizers
    ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    spelled = [b"".join(table[i] for i in x) for table, x in zip((a_bytes, b_bytes), ids, strict=True)]
    if not text or spelled != [(" " + text).encode()] * 2:
        return []
    ends = []
    for table, side in zip((a_bytes, b_bytes), ids, strict=True):
        at = 0
        ends.append([at := at + len(table[i]) for i in side])
    cuts = sorted(set(ends[0]) & set(ends[1]))
    groups = [([], []) for _ in cuts]
    for k in (0, 1):
        for i, end in zip(ids[k], ends[k], strict=True):
            groups[bisect_left(cuts, end)][k].append(i)
    return groups


def _expected(texts, tokenizers):
    groups = [_groups(text or "", tokenizers) for text in texts]
    links = [[(p, q) for a, b in g for p in a for q in b] for g in groups]
    counts = Counter(pair for some in links for pair in set(some))
    best = Counter()
    for (p, _), n in counts.items():
        best[p] = max(best[p], n)
    for g, some in zip(groups, links, strict=True):
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in g)
        yield (sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), len(some),
               sum(counts[pair] == best[pair[0]] for pair in some), sum(counts[pair] for pair in some),
               hashlib.sha256(text.encode()).hexdigest() if g else "")


def test_alignment_equals_a_plain_search(spark, tokenizers):
    rng = random.Random(4)
    pieces = [" ", "  ", "\n", "the", " unbelievable", " Zürich", "日本語", "👍🏽", "1234", " don't", "<|endoftext|>", "<s>", "<0x0A>", " x"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(1, 12))) for _ in range(150)]
    # nothing, white space only, a mark that one tokenizer takes for a space, repeated rows, and a very long text
    texts += [None, "", " ", "a▁b", *texts[:30], "extraordinarily " * 20_000, "z" * 3_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(5)
    found = alignment.align(spark, rows).sort("doc_id").collect()
    assert [tuple(r[c] for c in FIGURES) for r in found] == list(_expected(texts, tokenizers))


def test_chunks_share_their_counts(spark, tokenizers, monkeypatch):
    texts = ["one two three", "two three four", None, "three four five " * 3]
    monkeypatch.setattr(alignment, "CHUNK_BYTES", 10)
    rows = spark.createDataFrame([(f"d{i}", text) for i, text in enumerate(texts)], "name string, body string").coalesce(1)
    found = alignment.align(spark, rows, id_column="name", text_column="body").sort("name").collect()
    assert [tuple(r[c] for c in FIGURES) for r in found] == list(_expected(texts, tokenizers))


def test_empty_table(spark):
    assert alignment.align(spark, spark.createDataFrame([], "doc_id long, text string")).collect() == []
