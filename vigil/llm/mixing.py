"""Mixing sources to target weights.

Each source gets a budget of words.  Its documents stand in a random but fixed
order (a hash of their ids), and the mix takes them in that order until the
budget is used up, exactly: the last document gives only part of its words.  A
budget above the source's size repeats the source as a whole, then cuts.

The order is spread over the cluster: hash ranges are summed, the few sums of a
source show in which range its cut lies, and only that range is put in order.
The outcome is one cut point a source, so texts are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.session import materialize

#: Hash ranges a source is summed over: two to the power of this.
RANGE_BITS = 12


def count_words(text: Column) -> Column:
    """Words parted by ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: DataFrame, share: float, most_epochs: int) -> DataFrame:
    """Add ``target`` to ``source, source_size, weight``, one row a source.

    The targets share ``share`` times all words by weight.  None exceeds
    ``most_epochs`` times its source; what that leaves over goes to the others by weight.
    """
    cap = F.col("source_size") * float(most_epochs)
    everything, before = Window.partitionBy(), Window.orderBy(cap / F.col("weight"), "source").rowsBetween(
        Window.unboundedPreceding, -1)
    capped, weight = F.coalesce(F.sum(cap).over(before), F.lit(0.0)), F.coalesce(F.sum("weight").over(before), F.lit(0))
    total = F.least(F.sum("source_size").over(everything) * share, F.sum(cap).over(everything))
    # words a unit of weight if all sources before this one reach their cap: the largest is the right one
    level = sizes.withColumn("level", (total - capped) / (F.sum("weight").over(everything) - weight))
    return level.withColumn("target", F.least(cap, F.col("weight") * F.max("level").over(everything))).drop("level")


def _source(column: Column) -> list[Column]:
    return [column.isNull().alias("no_source"), F.coalesce(column, F.lit("")).alias("source")]


def _order(seed: int, id_column: str) -> Column:
    return F.xxhash64(F.lit(seed), id_column)


def cuts(spark: SparkSession, sized: DataFrame, weights: DataFrame, share: float, most_epochs: int) -> DataFrame:
    """One row a source with its target, whole epochs and the place of its cut.

    ``sized`` has ``no_source, source, place, size``, where ``place`` (a struct) orders a
    source's documents and begins with the hash ``key``.  Rows with equal places share a cut.
    """
    keys = ["no_source", "source"]
    part = F.shiftright("place.key", 64 - RANGE_BITS)
    sums = sized.groupBy(*keys, part.alias("part")).agg(F.sum("size").alias("n"))
    sums = materialize(spark, sums, "mixing")
    sizes = sums.groupBy(*keys).agg(F.sum("n").alias("source_size")).join(weights, keys)
    budget = F.floor("target")
    plan = materialize(spark, targets(sizes, share, most_epochs).withColumn(
        "epochs", F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0))
        .withColumn("rest", budget - F.col("epochs") * F.col("source_size")), "mixing")

    def crossing(rows: DataFrame, order: str) -> DataFrame:
        """The row of each source in which the running sum of ``n`` reaches ``rest``."""
        until = F.sum("n").over(Window.partitionBy(*keys).orderBy(order))
        return (rows.withColumn("before", until - F.col("n"))
                .where((F.col("before") < F.col("rest")) & (F.col("rest") <= F.col("before") + F.col("n"))))

    ranges = crossing(sums.join(plan.select(*keys, "rest"), keys), "part")
    inside = (sized.withColumn("part", part)
              .join(ranges.select(*keys, "part", (F.col("rest") - F.col("before")).alias("rest")), [*keys, "part"])
              .groupBy(*keys, "place", "rest").agg(F.sum("size").alias("n"), F.count("*").alias("rows")))
    cut = crossing(inside, "place").select(
        *keys, F.col("place").alias("cut"), F.floor((F.col("rest") - F.col("before")) / F.col("rows")).alias("cut_words"))
    return materialize(spark, plan.join(cut, keys, "left").drop("rest", "weight"), "mixing")


def words_taken() -> Column:
    """Words that the mix takes of a document joined to its source's cut."""
    last = (F.when(F.col("place") < F.col("cut"), F.col("size"))
            .when(F.col("place") == F.col("cut"), F.col("cut_words")).otherwise(0))
    return F.col("epochs") * F.col("size") + last


def cycled_weights(sources: DataFrame, cycle: tuple[int, ...] = (3, 1, 2)) -> DataFrame:
    """Weights given to the sources in the order of their names, over and over; null comes last."""
    at = F.row_number().over(Window.orderBy("no_source", "source")) - 1
    return sources.select("no_source", "source").distinct().withColumn(
        "weight", F.element_at(F.array(*map(F.lit, cycle)), at % len(cycle) + 1))


def mix_sizes(spark: SparkSession, documents: DataFrame, weights: DataFrame | None = None, share: float = 1.5,
              most_epochs: int = 2, seed: int = 0, id_column: str = "doc_id") -> DataFrame:
    """``id, size, source_size, target, taken`` for every row of ``documents``.

    ``weights`` has ``source, weight`` (positive), null standing for documents without
    a source; left out, sources weigh 3, 1, 2 and so on by name.  Documents of
    sources that it lacks are left out.  A null or empty text has size 0 and gives
    nothing.  Rows repeated under one id share its place.
    """
    size = count_words(F.col("text"))
    sized = materialize(spark, documents.select(F.col(id_column).alias("id"), *_source(F.col("source")), size.alias("size"))
                        .withColumn("place", F.struct(_order(seed, "id").alias("key"), "id", "size")), "mixing")
    weights = cycled_weights(sized) if weights is None else weights.select(*_source(F.col("source")), "weight")
    plan = cuts(spark, sized, weights, share, most_epochs)
    return sized.join(plan, ["no_source", "source"]).select(
        F.col("id").alias(id_column), "size", "source_size", "target", words_taken().alias("taken"))


def mixed(spark: SparkSession, documents: DataFrame, weights: DataFrame | None = None, share: float = 1.5,
          most_epochs: int = 2, seed: int = 0, id_column: str = "doc_id") -> DataFrame:
    """The mix itself: each document once for every epoch that uses it.

    Adds ``epoch`` (from 0) and ``epoch_words``, the leading words of the text that this
    epoch takes: all but for the one document at the source's cut.  Columns of these
    names are replaced.
    """
    size = count_words(F.col("row.text"))
    rows = documents.select(F.struct("*").alias("row")).select("row", *_source(F.col("row.source")), size.alias("size")) \
        .withColumn("place", F.struct(F.xxhash64(F.lit(seed), F.col(f"row.{id_column}")).alias("key"),
                                      F.col(f"row.{id_column}").alias("id"), "size"))
    sized = materialize(spark, rows.drop("row"), "mixing")
    weights = cycled_weights(sized) if weights is None else weights.select(*_source(F.col("source")), "weight")
    plan = cuts(spark, sized, weights, share, most_epochs)
    taken = rows.join(plan, ["no_source", "source"]).withColumn("taken", words_taken()).where("taken > 0")
    copies = taken.select("row", "taken", "size", F.explode(F.sequence(F.lit(0), F.ceil(F.col("taken") / F.col("size")).cast("int") - 1)).alias("n"))
    added = {"epoch": F.col("n"), "epoch_words": F.least("size", F.col("taken") - F.col("n") * F.col("size"))}
    kept = [F.col(f"row.`{c}`") for c in documents.columns if c not in added]
    return copies.select(*kept, *(value.alias(name) for name, value in added.items()))


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix of half again the corpus takes."""
    return mix_sizes(spark, spark.read.parquet(f"{sf_dir}/documents.parquet"))
