"""Near-duplicates against a comparison of all pairs."""

import random

import numpy as np
import pytest

from tests.llm.corpus import documents, odd_rows, prose, table
from vigil.llm import near_duplicates as nd
from vigil.llm.near_duplicates import near_duplicates, without_near_duplicates


def expected(rows, length, percent=80):
    sets = {}
    for row in rows:
        w = (row[1] or "").encode().lower().split()
        sets[row[0]] = {tuple(w[k:k + length]) for k in range(max(1, len(w) - length + 1))} if w else set()
    component = {k: k for k in sets}

    def find(k):
        while component[k] != k:
            k = component[k]
        return k

    for a, x in sets.items():
        for b, y in sets.items():
            if a < b and x and y and 100 * len(x & y) >= percent * len(x | y):
                low, high = sorted((find(a), find(b)))
                component[high] = low
    return {k: (len(s), find(k)) for k, s in sets.items()}


def edited(text, n, seed):
    words, pick = text.split(), random.Random(seed)
    for k in pick.sample(range(len(words)), n):
        words[k] = f"edit{seed}x{k}"
    return " ".join(words)


@pytest.mark.parametrize("length", [2, 5])
def test_equals_all_pairs(spark, length):
    base = prose(7, 200)
    texts = [prose(100 + k, 60) for k in range(20)] + [edited(base, k % 12, k) for k in range(40)] + [base] * 5
    rows = documents(texts) + odd_rows()
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(spark, table(spark, rows), shingle_words=length).collect()}
    assert got == expected(rows, length)


def test_keeps_one_of_each_group_and_all_columns(spark):
    rows = documents([prose(3, 50)] * 4 + [None, None, ""])
    kept = without_near_duplicates(spark, table(spark, rows))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 4, 5, 6]
    assert sorted(kept.columns) == sorted(table(spark, rows).columns)


def test_rows_repeated_under_one_id_or_without_one_leave_a_single_row(spark):
    # a table landed twice, and copies without an id
    texts = [prose(3, 50), prose(3, 50), prose(4, 50), prose(5, 50)]
    rows = documents(texts) * 2 + [(None, text, "en", "s0", None, "e") for text in (prose(4, 50), prose(6, 50), prose(6, 50), None)]
    kept = without_near_duplicates(spark, table(spark, rows)).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0, r.text or "") for r in kept) == \
        [(False, 0, prose(3, 50)), (False, 2, prose(4, 50)), (False, 3, prose(5, 50)), (True, 0, ""), (True, 0, prose(6, 50))]


def test_short_texts_that_share_four_of_five_words(spark):
    # their signatures agree far less than their words
    texts = ["batel lynar fomis gunar cenar", "ditel lynar fonar basha dipe", "bamis cesha fomis basha cepe"]
    rows = documents([part for text in texts for part in (text, text.rsplit(" ", 1)[0])])
    got = near_duplicates(spark, table(spark, rows), shingle_words=1).collect()
    assert {r.doc_id: r.component_id for r in got} == {k: k - k % 2 for k in range(6)}


@pytest.mark.parametrize("size", [8, 32, 1000])
def test_signatures_scatter_as_independent_bits_do(size):
    rng, orders = np.random.default_rng(1), nd.random_orders()
    shared = size * 8 // 9
    similarity = shared / (2 * size - shared)
    found = []
    for _ in range(400):
        hashes = rng.integers(0, 2**64, 2 * size - shared, dtype=np.uint64)
        a, b = (nd.bit_planes(nd.minima(part, orders)) for part in (hashes[:size], hashes[size - shared:]))
        differ = np.bitwise_or.reduce([x ^ y for x, y in zip(a, b, strict=True)]).view(np.uint64)
        chance = 0.5 ** nd.BITS
        found.append((1 - int(np.bitwise_count(differ).sum()) / nd.MINIMA - chance) / (1 - chance))
    agree = similarity + (1 - similarity) * chance
    scatter = (agree * (1 - agree) / nd.MINIMA) ** 0.5 / (1 - chance)
    assert abs(np.mean(found) - similarity) < 4 * scatter / 20
    assert 0.85 * scatter < np.std(found) < 1.15 * scatter


def test_empty_table(spark):
    assert near_duplicates(spark, table(spark, [])).count() == 0
