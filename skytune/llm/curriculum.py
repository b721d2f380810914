"""Mixing of sources to target weights that change over the course of training.

Each source has a schedule: its weight at points of training time from 0 to 1,
with straight lines between them.  The area under a schedule decides how many
words the source gives in total, its shape decides when they are due.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytune.session import materialize
from skytune.sources.tables import table_file

WORD = r"[^\x20\x09-\x0D]+"
MAX_REPEATS = 3
BUCKET_ROWS = 5_000
SCHEDULE_TYPE = "weight double, lines array<struct<start:double,weight:double,slope:double,area:double>>"

# Weights 1, 2 and 3 over the whole of training: the first source fades, the third grows.
SCHEDULES = [[(0.0, 1.5), (1.0, 0.5)], [(0.0, 2.0), (1.0, 2.0)], [(0.0, 2.0), (0.5, 3.0), (1.0, 4.0)]]


def integrate(points: list[tuple[float, float]]) -> tuple[float, list[tuple[float, float, float, float]]]:
    """Area under a schedule, and its lines with the area before each of them."""
    area, lines = 0.0, []
    for (start, weight), (end, next_weight) in pairwise(points):
        lines.append((start, weight, (next_weight - weight) / (end - start), area))
        area += (end - start) * (weight + next_weight) / 2
    return area, lines


def deal_schedules(spark: SparkSession, sources: DataFrame, schedules: list[list[tuple[float, float]]]) -> DataFrame:
    """Give each ``source`` a schedule: in code point order, null last, starting over when all are used."""
    table = spark.createDataFrame([(i, *integrate(s)) for i, s in enumerate(schedules)], f"turn int, {SCHEDULE_TYPE}")
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))  # one row per source
    turns = sources.select("source").distinct().withColumn("turn", (number - 1) % len(schedules))
    return turns.join(F.broadcast(table), "turn").drop("turn")


def source_targets(sizes: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target``, the words each source gives, to rows of source, source_size and weight.

    Targets share the size of all sources by weight, but none is above
    ``max_repeats`` times its own size; what that leaves over goes to the others
    by weight.  With the sources in the order in which they reach their limit,
    the words for each unit of weight are the most that any point of that order gives.
    """
    limit = F.col("source_size") * max_repeats
    order = Window.orderBy(F.when(F.col("weight") > 0, limit / F.col("weight")).asc_nulls_last(),
                           F.col("source").asc_nulls_last())
    before, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0))
    weight_left = F.sum("weight").over(rest)
    share = sizes.withColumn("share", F.when(weight_left > 0, left / weight_left))
    most = F.coalesce(F.max("share").over(everything), F.lit(0.0))
    return share.withColumn("target", F.least(limit.cast("double"), F.col("weight") * most)).drop("share")


def _due(demand: Column) -> Column:
    """Training time at which a source has given the share ``demand`` (0 to 1) of its words."""
    area = demand * F.col("weight")
    line = F.element_at(F.filter("lines", lambda s: s["area"] <= area), -1)
    rest = area - line["area"]
    slope = F.sqrt(F.greatest(F.lit(0.0), line["weight"] * line["weight"] + 2 * line["slope"] * rest))
    return line["start"] + F.when(rest > 0, 2 * rest / (line["weight"] + slope)).otherwise(0.0)


def mix_documents(spark: SparkSession, docs: DataFrame, schedules: list[list[tuple[float, float]]],
                  max_repeats: int = MAX_REPEATS, id_col: str = "doc_id", text_col: str = "text",
                  source_col: str = "source") -> DataFrame:
    """Decide how often and when each document is read, and sort the documents by that time.

    A source's documents stand in a fixed random order, set by id and text, and
    are read from the first on, all over again as long as its target asks for
    more.  A document is due when the demand that has built up by its source's
    schedule reaches it.  Returns a row per document: doc_id, source, size
    (words), source_size, target, taken (words the mix reads, repeats counted)
    and copies, an array of ``position`` (training time) and ``words``; only the
    copy at which a source reaches its target can be short of the whole text.
    Rows are range-sorted by their first position, those not read last.

    Null and empty texts have no words and no copies.  A null source is a
    source of its own, null ids and repeated rows count like any other, and an
    empty table gives no rows.  Other columns are not read.
    """
    text = F.col(text_col)
    sized = materialize(spark, docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.col(id_col), text).alias("order")), "sizes")
    buckets = sized.count() // BUCKET_ROWS + 1
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    dealt = deal_schedules(spark, sizes, schedules).withColumnRenamed("source", "of")
    planned = sizes.join(dealt, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    sources = materialize(spark, source_targets(planned, max_repeats).select(
        F.col("source").alias("of"), number.alias("number"), "source_size", "weight", "lines", "target"), "sources")

    # Words before each document in its source: those of earlier buckets, then those before it in its bucket.
    placed = sized.join(sources.select("of", "number"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    placed = placed.withColumn("bucket", F.pmod("order", F.lit(buckets)))
    group = ["number", "bucket"]
    earlier = Window.partitionBy("number").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = placed.groupBy(*group).agg(F.sum("size").alias("words")).select(
        *group, F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before"))
    in_bucket = Window.partitionBy(*group).orderBy("order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = (placed.withColumn("inside", F.coalesce(F.sum("size").over(in_bucket), F.lit(0)))
              .join(before, group).join(sources.drop("of"), "number"))

    goal = F.round("target").cast("long")

    def copy(repeat: Column) -> Column:
        start = F.col("before") + F.col("inside") + repeat * F.col("source_size")
        words = F.greatest(F.lit(0), F.least(F.col("size"), goal - start))
        return F.struct(F.when(words > 0, _due(start / F.col("target"))).alias("position"), words.alias("words"))

    copies = F.filter(F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)), copy), lambda c: c["words"] > 0)
    mixed = placed.withColumn("copies", copies).select(
        "doc_id", "source", "size", "source_size", "target",
        F.aggregate("copies", F.lit(0).cast("long"), lambda total, c: total + c["words"]).alias("taken"), "copies")
    first = [F.get("copies", F.lit(0))["position"].asc_nulls_last(), F.col("doc_id")]
    return mixed.repartitionByRange(*first).sortWithinPartitions(*first)


def training_order(mixed: DataFrame) -> DataFrame:
    """One row per copy that training reads, in order: position, doc_id, source, words."""
    copies = mixed.select("doc_id", "source", F.inline("copies"))
    order = ["position", "doc_id"]
    return copies.repartitionByRange(*order).sortWithinPartitions(*order).select(*order, "source", "words")


def mixed_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole ``documents`` table mixed by source, with weights 1, 2 and 3 in turn."""
    mixed = mix_documents(spark, spark.read.parquet(table_file(base_dir, "documents")), SCHEDULES)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
