"""Classifiers judged on rows that they have not learnt from."""

import random

from tests.llm.corpus import documents, odd_rows, prose, table
from vigil.llm import quality_rules, toxicity


def test_toxicity_chain(spark):
    pick = random.Random(1)
    bad = ["zogwort", "kraxig", "plumf"]  # invented terms of abuse
    texts = [prose(k, 60) + (" " + " ".join(pick.choices(bad, k=3)) if k % 4 == 0 else "") for k in range(400)]
    rows = documents(texts) + odd_rows()
    labels = spark.createDataFrame([(k, int(k % 2 == 0), int(k % 4 == 0)) for k in range(200)] + [(901, None, 1)], "doc_id long, even int, toxic int")
    docs = table(spark, rows)
    got = {r.doc_id: r.toxic for r in toxicity.toxicity(spark, docs, labels, ("even", "toxic")).collect()}
    assert len(got) == len(rows)
    found = {k for k in range(200, 400) if got[k] >= 0.5}
    assert all(k % 4 == 0 for k in found) and len(found) >= 0.9 * 50
    kept = toxicity.without_toxic(spark, docs, labels, ("even", "toxic"))
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {k for k, p in got.items() if p < 0.5}


def test_toxicity_without_labels(spark):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.toxicity(spark, table(spark, odd_rows()), none).where("toxic >= 0.5").count() == 0
    assert toxicity.toxicity(spark, table(spark, []), none).count() == 0


def test_quality_rules(spark):
    texts = [prose(k, 80) if k % 3 else " ".join(f"{w}$$" for w in prose(k, 80).split()) for k in range(300)]
    docs = table(spark, documents(texts) + odd_rows())
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(150)], "doc_id long, quality int")
    got = {r.doc_id: r.score for r in quality_rules.quality(spark, docs, labels).collect()}
    assert all((got[k] >= 0.5) == (k % 3 > 0) for k in range(150, 300)) and all(0 <= s <= 1 for s in got.values())
    one = quality_rules.quality(spark, docs, labels.where("quality = 1"))
    assert {r.score for r in one.collect()} == {1.0}


def test_rules_of_a_printed_tree():
    tree = "Tree\n  If (feature 0 <= 1.5)\n   If (feature 1 <= 2.0)\n    Predict: 0.0\n   Else (feature 1 > 2.0)\n    Predict: 1.0\n  Else (feature 0 > 1.5)\n   Predict: 1.0\n"
    assert quality_rules.rules_of(tree) == {
        "x[0] <= 1.5D", "x[0] > 1.5D", "x[0] <= 1.5D AND x[1] <= 2.0D", "x[0] <= 1.5D AND x[1] > 2.0D"}
