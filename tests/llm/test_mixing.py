"""Budgets of a mix and the words taken for them."""

import pytest

from tests.llm.corpus import odd_rows, prose, table
from vigil.llm.mixing import mix_sizes, mixed


def corpus():
    sizes = {"a": [5, 50, 500], "b": [10] * 30, "c": [1000], "": [7, 9]}
    rows = [(s, n) for s, many in sizes.items() for n in many]
    return [(k, prose(k, n), "en", s, None, None) for k, (s, n) in enumerate(rows)] + odd_rows()


def test_budgets_are_met_exactly(spark):
    docs = table(spark, corpus())
    rows = mix_sizes(spark, docs).toPandas()
    assert len(rows) == len(corpus())
    source = {r[0]: r[3] for r in corpus()}
    rows["source"] = rows.doc_id.map(lambda k: f"={source[k]}" if source[k] is not None else "null")
    groups = rows.groupby("source")
    assert ((groups["taken"].sum() - groups["target"].first()).abs() <= 1).all()
    assert (rows.taken <= 2 * rows["size"]).all() and (groups["size"].sum() == groups["source_size"].first()).all()
    assert groups["target"].first().sum() == pytest.approx(1.5 * rows["size"].sum())
    again = mix_sizes(spark, docs.repartition(7)).toPandas().set_index("doc_id").taken
    assert (again.loc[rows.doc_id].to_numpy() == rows.taken.to_numpy()).all()


def test_mix_repeats_documents_as_the_sizes_say(spark):
    docs = table(spark, corpus())
    taken = {r.doc_id: r.taken for r in mix_sizes(spark, docs).collect() if r.taken}
    rows = mixed(spark, docs).groupBy("doc_id").sum("epoch_words").collect()
    assert {r[0]: r[1] for r in rows} == taken


def test_given_weights_and_clashing_columns(spark):
    docs = table(spark, corpus()).withColumnRenamed("extra", "epoch")
    weights = spark.createDataFrame([("a", 1.0), ("b", 1.0)], "source string, weight double")
    rows = mixed(spark, docs, weights, share=0.5)
    assert rows.columns.count("epoch") == 1
    assert {r.source: r.n for r in rows.groupBy("source").agg({"epoch_words": "sum"}).toDF("source", "n").collect()} == {"a": 213, "b": 213}


def test_empty_table(spark):
    assert mix_sizes(spark, table(spark, [])).count() == 0
