"""Token ids against the tokenizers library, and round trips."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from vigil.llm import bpe

PIECES = [" ", "  ", "\n", "\t ", "'", "'s", "'re", "'ll", "a", "ab", "don't", "Zé", "1", "23", "!", "?!", "<|endoftext|>",
          "<|endof", "text|>", " ", "　", "日本", "👍🏽", "\x1c", "\x85", "é", "²", "'d", " the", "x\u0000"]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.load()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def _texts(n=400):
    rng = random.Random(5)
    made = ["".join(rng.choice(PIECES) for _ in range(rng.randint(0, 15))) for _ in range(n)]
    long = "".join(rng.choice("abcdefgh") for _ in range(50_000)) + " and " * 30_000
    return [*made, *made[:20], long, "", None]


@pytest.mark.parametrize("special", [True, False])
def test_ids_equal_the_library_and_decode_to_the_text(spark, library, special):
    texts = _texts()
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(3)
    encoded = bpe.encode(spark, rows, special=special, lexicon_share=1e-4)
    found = {r.doc_id: r for r in bpe.decode(spark, encoded).collect()}
    library.encode_special_tokens = not special
    for i, text in enumerate(texts):
        assert found[i].ids == library.encode(text or "", add_special_tokens=False).ids, text
        assert found[i].decoded == (text or "")
    both = bpe.encode(spark, rows, special=special, decoded=True, lexicon_share=1e-4).collect()
    assert sorted(tuple(r) for r in both) == sorted(tuple(r) for r in found.values())


def test_empty_table_and_missing_ids(spark):
    empty = spark.createDataFrame([], "doc_id string, text string")
    assert bpe.encode(spark, empty).collect() == []
    rows = spark.createDataFrame([(1, [0, 50_256, 0], "x"), (2, None, "x"), (3, [], None)], "doc_id int, ids array<int>, decoded string")
    assert [r.decoded for r in bpe.decode(spark, rows).sort("doc_id").collect()] == ["!<|endoftext|>!", "", ""]


def test_merging_many_words_equals_merging_one(vocabulary):
    rng = random.Random(2)
    words = [bytes(rng.choice(b"aaabcthein \xc3\xa9") for _ in range(rng.randint(0, 60))) for _ in range(500)]
    words += [b"a" * 255, b"a" * 257, b"<|endoftext|>"]
    found = bpe.merged_words(pa.array(words, pa.large_binary()), vocabulary).to_pylist()
    assert found == [*(bpe.merged(word, vocabulary) for word in words[:-1]), [50_256]]


def test_lexicon_numbers_its_words_and_shares_their_ends(tmp_path):
    words = sorted({(a + b + c).encode() for a in ("", "un", "re") for b in ("do", "tie", "é") for c in ("", "s", "ing")})
    lexicon = bpe.compiled((word, [len(word), i]) for i, word in enumerate(words))
    path = tmp_path / "lexicon.npy"
    path.write_bytes(bpe.packed(lexicon))
    lexicon = bpe.mapped(str(path))
    asked = [*words, b"", b"und", b"undos!", b"dox"]
    assert lexicon.places(pa.array(asked, pa.large_binary())).tolist() == [*range(len(words)), -1, -1, -1, -1]
    assert lexicon.ids[lexicon.first[3]:lexicon.first[4]].tolist() == [len(words[3]), 3]
    # "do", "undo" and "redo" go on alike, so there are far fewer states than beginnings of words
    beginnings = {word[:k] for word in words for k in range(len(word) + 1)}
    assert len(lexicon.final) < len(beginnings) / 2
    nothing = bpe.compiled([])
    assert nothing.places(pa.array([b"a", b""], pa.large_binary())).tolist() == [-1, -1]


def test_long_texts_are_cut_without_a_change(vocabulary, monkeypatch):
    texts = pa.array([" the cat  sat's\n on <|endoftext|> it" * 50, "é é", None, " a b"])
    whole, first = bpe.split(texts, vocabulary)
    monkeypatch.setattr(bpe, "PART_BYTES", 40)
    parts, again = bpe.split(texts, vocabulary)
    assert parts.equals(whole) and first.tolist() == again.tolist()
