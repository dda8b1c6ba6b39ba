"""Benchmark windows against a search at every place."""

import re

from tests.llm.corpus import documents, odd_rows, prose, table
from vigil.llm import contamination as c

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(chr(ord(x) + 32) if "A" <= x <= "Z" else x for x in text or ""))


def expected(rows, items, size=10):
    out = {}
    for row in rows:
        w, hit, found = words(row[1]), set(), set()
        for item, text in items:
            x = words(text)
            for k in range(max(1, len(x) - size + 1) if x else 0):
                part = x[k:k + size]
                for at in range(len(w) - len(part) + 1):
                    if w[at:at + len(part)] == part:
                        hit.update(range(at, at + len(part)))
                        found |= {str(item)} - {"None"}
        out[row[0]] = (len(w), len(hit), sorted(found), bool(hit))
    return out


def corpus():
    items = [(1, prose(50, 30)), (2, prose(51, 12)), (10, prose(51, 12)), (3, "Unique-short item"), (4, None), (5, ""), (None, prose(52, 11))]
    first = items[0][1]
    texts = [prose(k, 80) for k in range(5)] + [
        prose(6, 20) + " " + first + " " + first, " ".join(first.split()[:9]), " ".join(first.split()[3:14]).upper(),
        prose(51, 12) + " unique, short\nITEM", prose(52, 11), "unique short"]
    return documents(texts) + odd_rows(), items


def test_equals_search_at_every_place(spark, monkeypatch):
    rows, items = corpus()
    bench = spark.createDataFrame(items, "item_id long, text string")
    for at_once in (c.WINDOWS_AT_ONCE, 7):
        monkeypatch.setattr(c, "WINDOWS_AT_ONCE", at_once)
        got = {r.doc_id: (r.n_words, r.n_hit, list(r["items"]), r.contaminated)
               for r in c.contamination(spark, table(spark, rows), bench).collect()}
        assert got == expected(rows, items)
        clean = {r.doc_id for r in c.without_benchmark_passages(spark, table(spark, rows), bench).collect()}
        assert clean == {k for k, v in got.items() if not v[3]}


def test_empty_tables(spark):
    rows, _ = corpus()
    none = spark.createDataFrame([], "item_id long, text string")
    assert c.contamination(spark, table(spark, rows), none).where("contaminated").count() == 0
    assert c.contamination(spark, table(spark, []), none).count() == 0
