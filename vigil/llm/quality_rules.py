"""Text quality by a sparse ensemble of rules over simple statistics.

Shallow trees learn to tell good texts from bad.  Every path from a root to a node
is a rule, such as ``symbols > 0.04 AND words <= 310``.  A lasso logistic regression
on all rules gives most of them no weight; the few that are left are compiled into one
column expression, which can be read, and scores any number of texts without a model.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.outliers import with_statistics
from vigil.session import materialize

#: The statistics that rules are about, for a text with the counts of :func:`with_statistics`.
STATISTICS = {
    "words": "n_words",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols": "n_symbols / greatest(word_chars, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_words, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "capitals": "(char_length(text) - char_length(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', ''))) / greatest(word_chars, 1)",
    "marks": "(char_length(text) - char_length(translate(text, '!?', ''))) / greatest(word_chars, 1)",
    "digits": "(char_length(text) - char_length(translate(text, '0123456789', ''))) / greatest(word_chars, 1)",
}
TREES, DEPTH = 24, 3


def rules_of(tree: str) -> set[str]:
    """All paths of a printed decision tree as SQL conditions on the array ``x``."""
    path: list[str] = []
    rules = set()
    for line in tree.splitlines():
        if found := re.match(r"( +)(?:If|Else) \(feature (\d+) (<=|>) ([-+.\deE]+)\)", line):
            depth = len(found[1]) - 2
            path = [*path[:depth], f"x[{found[2]}] {found[3]} {float(found[4])!r}D"]
            rules.add(" AND ".join(path))
    return rules


def train(rows: DataFrame, penalty: float = 0.002) -> Column:
    """A column expression on ``x`` for the probability of ``label`` 1.

    Without rows of both labels it is the share of label 1 (a half for no rows).
    """
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(counts) < 2:
        return F.lit(float(next(iter(counts), 0.5)))
    vectors = rows.select("label", "x", array_to_vector("x").alias("features"))
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, featureSubsetStrategy="onethird",
                                    minInstancesPerNode=5, seed=0).fit(vectors)
    rules = sorted(set().union(*(rules_of(tree.toDebugString) for tree in forest.trees)))
    if not rules:
        return F.lit(counts[1.0] / sum(counts.values()))
    held = F.array(*(F.expr(f"double({rule})") for rule in rules))
    lasso = LogisticRegression(regParam=penalty, elasticNetParam=1.0, standardization=False, maxIter=60).fit(
        rows.select("label", array_to_vector(held).alias("features")))
    terms = [f"if({rule}, {weight!r}D, 0D)" for rule, weight in zip(rules, map(float, lasso.coefficients), strict=True) if weight]
    return F.expr(f"1 / (1 + exp(-({' + '.join([f'{float(lasso.intercept)!r}D', *terms])})))")


def quality(spark: SparkSession, documents: DataFrame, labels: DataFrame, id_column: str = "doc_id",
            label_column: str = "quality") -> DataFrame:
    """The id of every document and ``score``, its probability of label 1.

    ``labels`` are the rows to learn from; those without a label are left out.  A null text
    counts as an empty one.
    """
    rows = with_statistics(documents.select(F.col(id_column).alias("id"), F.coalesce("text", F.lit("")).alias("text")))
    rows = materialize(spark, rows.select("id", F.array(*(F.expr(s).cast("double") for s in STATISTICS.values())).alias("x")),
                       "quality_rules")
    known = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("double").alias("label")).dropna()
    learnt = train(materialize(spark, rows.join(known, "id").select("label", "x"), "quality_rules"))
    return rows.select(F.col("id").alias(id_column), learnt.alias("score"))


def document_quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, learnt from two thirds of the labels; the rest can test it."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = quality(spark, spark.read.parquet(f"{sf_dir}/documents.parquet"),
                    spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
