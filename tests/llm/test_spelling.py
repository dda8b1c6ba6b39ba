"""Spelling variants against a search through all possible edits."""

from __future__ import annotations

import random

from vigil.llm import spelling

SCHEMA = "word string, n long"


def _edits(word, letters):
    for k in range(len(word) + 1):
        yield from (word[:k] + x + word[k:] for x in letters)
        if k < len(word):
            yield word[:k] + word[k + 1:]
            yield from (word[:k] + x + word[k + 1:] for x in letters)


def _expected(counts, ratio=10):
    letters = sorted(set("".join(counts)))
    form, rows = {}, []
    near = {w: {v for v in _edits(w, letters) if v in counts and v != w} for w in counts}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= ratio * counts[word] else None
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        rows.append((word, form[word], root, n, len(near[word]), counts[form[word]] if form[word] else None))
    return sorted(rows)


def _found(spark, counts):
    words = spark.createDataFrame(list(counts.items()), SCHEMA)
    return sorted(tuple(r) for r in spelling.spelling_groups(spark, words).collect())


def test_groups_equal_a_search_through_all_edits(spark):
    rng = random.Random(3)
    counts = {}
    for _ in range(150):
        word = "".join(rng.choice("abé") for _ in range(rng.randint(7, 12)))
        for _ in range(8):
            counts[word] = rng.choice([2, 3, 20, 30, 300, 3000])
            k = rng.randrange(len(word))
            word = rng.choice([word[:k] + word[k + 1:], word[:k] + rng.choice("abéz") + word[k:],
                               word[:k] + rng.choice("abéz") + word[k + 1:]])
            if len(word) < 7:
                break
    assert _found(spark, counts) == _expected(counts)


def test_ties_repeated_letters_and_very_long_words(spark):
    long = "ab" * 30_000
    counts = {"aaaaaaa": 2, "aaaaaaaa": 20, "aaaaaaaaa": 200, "aaaaaab": 20, long: 40, long[1:]: 4, long[:-1] + "é": 3}
    found = {row[0]: row[1:] for row in _found(spark, counts)}
    # the first of two equally frequent forms, and the chain of forms to its end
    assert found["aaaaaaa"] == ("aaaaaaaa", "aaaaaaaaa", 2, 2, 20)
    assert found["aaaaaab"] == (None, "aaaaaab", 20, 1, None)
    assert found[long[1:]] == (long, long, 4, 1, 40)
    assert found[long[:-1] + "é"] == (long, long, 3, 1, 40)


def test_no_words(spark):
    assert _found(spark, {}) == []


def test_word_counts(spark):
    rows = [("Straßen straßen STRAßEN", 1), ("Ärgerlich ärgerlich", 2), (None, 3), ("", 4), ("kurz kurz einmaliges", 5),
            ("Café1latteee latteee", 6)]
    counts = spelling.word_counts(spark.createDataFrame(rows, "text string, n int"))
    # only ASCII letters count in lower case
    assert dict(counts.collect()) == {"straßen": 3, "latteee": 2}
    assert dict(spelling.word_counts(spark.createDataFrame(rows, "text string, n int"), min_count=1).collect())["Ärgerlich"] == 1
