"""Documents whose statistics are far from what is usual for their language and source.

Fixed limits drop texts that are too short or repeat themselves.  For the rest, each
language and source gets a robust centre and covariance of its text statistics, so
that junk within it doesn't widen them: the minimum covariance determinant, the
estimate from those three quarters of the documents that spread least.  Documents
beyond a Mahalanobis distance go.

The search begins from several rough estimates.  Each step takes the three quarters
nearest to the last estimate and estimates anew from these alone, which can only lower
the determinant; it ends when the determinant stops falling, and the lowest is kept.
A source is drawn towards its language as if it had some more documents of the
language's kind, which matters for small sources only.

All steps are DataFrame aggregations over a narrow table of statistics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.session import materialize

#: Statistics compared, each with a spread that a group has at least (groups of clean texts have none in some).
FEATURES = {
    "ln(word_chars / n_words)": 0.12,
    "sqrt(n_symbols / word_chars)": 0.06,
    "n_repeat_words / n_words": 0.08,
    "n_dup_lines / (n_dup_lines + 5)": 0.10,
}
#: Three quarters of a group, the most central ones, make its estimate.
CENTRAL = 0.75
#: A step that lowers the logarithm of the determinant by less is the last.
LEAST_FALL = 0.001
#: Median of a chi-square variable with as many degrees of freedom as there are features.
MIDDLE = 3.357
#: Distance between the quartiles of a standard normal variable.
QUARTILES = 1.349

_N = len(FEATURES)
#: Places of a covariance's lower triangle in the array that holds it.
_PAIRS = [(i, j) for i in range(_N) for j in range(i + 1)]

REPEATED_WORDS = """
    transform(array(if(size(w) < 3, cast(array() AS array<bigint>),
                       transform(sequence(0, size(w) - 3), i -> xxhash64(w[i], w[i + 1], w[i + 2])))), windows ->
        if(size(array_distinct(windows)) = size(windows), 0,
            transform(array(array_sort(transform(windows, (h, i) -> named_struct('h', h, 'i', i)))), s ->
                transform(array(array_sort(transform(
                    filter(s, (x, k) -> coalesce(get(s, k - 1).h = x.h, false) OR coalesce(get(s, k + 1).h = x.h, false)),
                    x -> x.i))), p ->
                    aggregate(transform(p, (x, k) -> least(3, coalesce(get(p, k + 1) - x, 3))), 0, (a, x) -> a + x)
                )[0])[0]))[0]"""


def with_statistics(documents: DataFrame) -> DataFrame:
    """Add counts of the words, their characters, symbols, repeated lines and repeated words of ``text``.

    Words are parted by ASCII white space.  A line is repeated if it has a word and
    equals an earlier one; a word is repeated if it lies in three consecutive words
    that occur more than once.  A null text has nothing.
    """
    text = F.coalesce("text", F.lit(""))
    length = lambda without: F.char_length(F.translate(text, without, ""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    repeated_lines = F.transform(F.array(lines), lambda x: F.size(x) - F.size(F.array_distinct(x)))[0]
    # an array of one element names a value, so that it is computed once
    words = F.expr(f"""transform(array(regexp_extract_all(coalesce(text, ''), '[^\\\\x20\\\\x09-\\\\x0D]+', 0)),
                       w -> named_struct('n', size(w), 'repeated', {REPEATED_WORDS}))[0]""")
    return documents.withColumn("_words", words).withColumns({
        "n_words": F.col("_words.n").cast("long"), "word_chars": length(" \t\n\v\f\r").cast("long"),
        "n_symbols": (F.char_length(text) - length("#*$%&|<>")).cast("long"),
        "n_dup_lines": repeated_lines.cast("long"), "n_repeat_words": F.col("_words.repeated").cast("long"),
    }).drop("_words")


def _distance(rows: DataFrame) -> Column:
    """Squared Mahalanobis distance of the array ``x`` from ``mean`` under the triangular factor ``factor``."""
    solved: list[Column] = []
    for i in range(_N):
        rest = rows["x"][i] - rows["mean"][i]
        for j, y in enumerate(solved):
            rest = rest - rows["factor"][_PAIRS.index((i, j))] * y
        solved.append(rest / rows["factor"][_PAIRS.index((i, i))])
    return sum((y * y for y in solved), F.lit(0.0))


def _moments() -> list[Column]:
    x = [F.col("x")[i] for i in range(_N)]
    return [F.array(*map(F.avg, x)).alias("mean"), F.array(*(F.covar_pop(x[i], x[j]) for i, j in _PAIRS)).alias("cov")]


def _with_factor(models: DataFrame) -> DataFrame:
    """Add the Cholesky factor of ``cov``, widened by the least spreads, and the logarithm of its determinant."""
    floor = list(FEATURES.values())
    out = models
    for place, (i, j) in enumerate(_PAIRS):
        rest = F.col("cov")[place] + (floor[i] ** 2 if i == j else 0.0)
        for k in range(j):
            rest = rest - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
        out = out.withColumn(f"l{i}{j}", F.sqrt(rest) if i == j else rest / F.col(f"l{j}{j}"))
    return out.select(*models.columns, F.array(*(F.col(f"l{i}{j}") for i, j in _PAIRS)).alias("factor"),
                      sum((2 * F.log(f"l{i}{i}") for i in range(_N)), F.lit(0.0)).alias("log_det"))


def _starts(rows: DataFrame) -> DataFrame:
    """Three rough estimates a group: medians with the least spreads, or with quartiles, and the plain covariance."""
    quartiles = [F.percentile_approx(F.col("x")[i], [0.25, 0.5, 0.75], 1000).alias(f"q{i}") for i in range(_N)]
    median = F.array(*(F.col(f"q{i}")[1] for i in range(_N)))
    wide = F.array(*(F.pow((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / QUARTILES, F.lit(2.0)) if i == j else F.lit(0.0) for i, j in _PAIRS))
    none = F.array(*(F.lit(0.0) for _ in _PAIRS))
    starts = [(median, none), (median, wide), (F.col("mean"), F.col("cov"))]
    return rows.groupBy("group").agg(*_moments(), *quartiles).select("group", F.explode(F.array(*(
        F.struct(F.lit(k).alias("start"), mean.alias("mean"), cov.alias("cov")) for k, (mean, cov) in enumerate(starts)))).alias("s")
    ).select("group", "s.*")


def _drawn(n: Column, more: Column) -> tuple[Column, Column]:
    """Mean and covariance of ``n`` documents (``mean``, ``cov``) with ``more`` documents (``prior.mean``, ``prior.cov``)."""
    share = more / (n + more)
    apart = [F.col("prior.mean")[i] - F.col("mean")[i] for i in range(_N)]
    return (F.array(*(F.col("mean")[i] + share * apart[i] for i in range(_N))),
            F.array(*(F.col("cov")[place] * (1 - share) + F.col("prior.cov")[place] * share + share * (1 - share) * apart[i] * apart[j]
                      for place, (i, j) in enumerate(_PAIRS))))


def minimum_covariance(spark: SparkSession, rows: DataFrame, priors: DataFrame) -> DataFrame:
    """``group, mean, cov, factor, scale`` of the least determinant found for each group of ``rows``.

    ``priors`` has ``group`` and ``prior``, a struct of ``mean, cov, scale`` and ``n``, the
    number of documents it counts for.  A distance divided by ``scale`` is as large as in
    a normal distribution.

    Models have a few rows a group and are written, so that large groups are never
    shuffled to meet them.
    """
    keys = ["group", "start"]
    more = F.col("prior.n")
    models = materialize(spark, _with_factor(_starts(rows)).join(priors, "group").withColumns(
        {"log_det": F.lit(float("inf")), "moving": F.lit(True)}), "outliers")
    while not models.where("moving").isEmpty():
        near = rows.join(models.where("moving").select(*keys, "mean", "factor"), "group")
        limits = near.select(*keys, _distance(near).alias("distance")).groupBy(*keys).agg(
            F.percentile_approx("distance", CENTRAL, 1000).alias("limit"))
        limited = materialize(spark, models.where("moving").select(*keys, "mean", "factor").join(limits, keys), "outliers")
        near = rows.join(limited, "group")
        central = near.where(_distance(near) <= F.col("limit")).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), *_moments())
        mean, cov = _drawn(F.col("n"), more)
        found = _with_factor(central.join(models.select(*keys, "prior"), keys).select(*keys, mean.alias("mean"), cov.alias("cov")))
        new = found.select(*keys, F.struct("mean", "cov", "factor", "log_det").alias("new"))
        falls = F.coalesce(F.col("new.log_det") < F.col("log_det") - LEAST_FALL, F.lit(False))
        models = materialize(spark, models.join(new, keys, "left").select(
            *keys, "prior", *(F.when(falls, F.col(f"new.{c}")).otherwise(F.col(c)).alias(c) for c in ("mean", "cov", "factor", "log_det")),
            falls.alias("moving")), "outliers")
    best = materialize(spark, models.groupBy("group").agg(F.min_by(F.struct("mean", "cov", "factor", "prior"), F.struct("log_det", "start")).alias("m"))
                       .select("group", "m.*"), "outliers")
    near = rows.join(best, "group")
    # the central part is narrower than the whole; its median distance says by how much
    middle = near.select("group", _distance(near).alias("distance")).groupBy("group").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("distance", 0.5, 1000).alias("middle"))
    own = F.greatest(F.col("middle") / MIDDLE, F.lit(1.0))
    return materialize(spark, best.join(middle, "group").select(
        "group", "mean", "cov", "factor", ((F.col("n") * own + more * F.col("prior.scale")) / (F.col("n") + more)).alias("scale")), "outliers")


def outliers(spark: SparkSession, documents: DataFrame, id_column: str = "doc_id", limit: float = 23.5,
             language_weight: float = 50.0) -> DataFrame:
    """The id of every document with its statistics, ``base_failed``, ``distance`` and ``kept``.

    ``base_failed`` marks texts of fewer than 50 words or with more than half of them
    repeated; they have no distance.  The others are compared within their language and
    source, where null is a value of its own.  The language as a whole counts for
    ``language_weight`` documents of each source.  ``kept`` is false for failed documents
    and beyond ``limit``, which by default one document in 10,000 of a normal
    distribution exceeds.
    """
    key = lambda *columns: F.to_json(F.array(*(F.col(c).cast("string") for c in columns)))
    rows = materialize(spark, with_statistics(documents.select(F.col(id_column).alias("id"), "text", "lang", "source"))
                       .withColumn("base_failed", F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words"))
                       .withColumns({"x": F.when(~F.col("base_failed"), F.array(*map(F.expr, FEATURES))),
                                     "language": key("lang"), "group": key("lang", "source")})
                       .drop("text", "lang", "source"), "outliers")
    passed = rows.where("NOT base_failed")
    prior = lambda mean, cov, scale, n: F.struct(mean.alias("mean"), cov.alias("cov"), scale.alias("scale"), F.lit(float(n)).alias("n"))
    zeros = lambda n: F.array(*(F.lit(0.0) for _ in range(n)))
    languages = minimum_covariance(
        spark, passed.select(F.col("language").alias("group"), "x"),
        passed.select(F.col("language").alias("group")).distinct().withColumn("prior", prior(zeros(_N), zeros(len(_PAIRS)), F.lit(1.0), 0)))
    priors = passed.select("language", "group").distinct().join(
        languages.select(F.col("group").alias("language"), prior(F.col("mean"), F.col("cov"), F.col("scale"), language_weight).alias("prior")),
        "language").drop("language")
    models = minimum_covariance(spark, passed.select("group", "x"), priors)
    far = rows.join(models, "group", "left")
    return (far.withColumn("distance", _distance(far) / F.col("scale"))
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("distance") <= limit, F.lit(False)))
            .drop("x", "language", "group", "mean", "cov", "factor", "scale").withColumnRenamed("id", id_column))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text statistics of every document and whether it is kept."""
    found = outliers(spark, spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        "base_failed", "kept", "distance")
