"""Mixing documents of several sources to target shares of words.

A source whose target exceeds its size is repeated: complete epochs first, then a part of one more. That part
is a weighted sample without replacement: each document draws an exponential key divided by its weight, and
documents are taken by rising key until their sizes fill what is left of the target. Keys follow from the
document and a seed, so reruns agree.

Keys fall into buckets of some ten thousand documents. Sums over buckets show in which one a source's target
ends, and only the documents of that bucket are sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martgraph.llm.frames import read_documents, stored

WEIGHTS = (1, 2, 3)
MOST_EPOCHS = 3
BUCKET_DOCUMENTS = 50_000
#: Most sources whose table every task may hold; with more, documents are joined with it.
SOURCES_IN_MEMORY = 100_000

WORD = r"[^\x20\x09-\x0D]+"
#: Characters that prose rarely has.
RARE_IN_PROSE = "0123456789#*$%&|<>{}[]\\^~_=+@"


def prose_weight(text: Column) -> Column:
    """Weight from 0.05 to 1 that falls with the share of digits and signs in a text."""
    prose = F.try_divide(F.length(F.translate(text, RARE_IN_PROSE, "")), F.length(text))
    return F.greatest(F.lit(0.05), F.coalesce(F.pow(prose, 4), F.lit(0.05)))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """Add a ``target`` to each row of ``sizes`` (source, source_size), one row per source.

    Sources in code point order, null last, have the ``weights`` in turn and share the sum of all sizes. A
    target stops at ``most_epochs`` times its source's size, and the others share the excess by weight.
    """
    in_order = Window.orderBy(F.col("source").isNull(), "source")
    turn = F.array(*map(F.lit, weights))[(F.row_number().over(in_order) - 1) % len(weights)]
    cap = F.lit(most_epochs) * F.col("source_size")
    # the sources that reach their cap are the first ones by cap and weight
    by_reach = Window.orderBy(cap / F.col("weight"), F.col("source").isNull(), "source")
    total = F.sum("source_size").over(Window.partitionBy())
    shared = total - (F.sum(cap).over(by_reach.rowsBetween(Window.unboundedPreceding, 0)) - cap)
    share = shared / F.sum("weight").over(by_reach.rowsBetween(0, Window.unboundedFollowing))
    return (sizes.withColumn("weight", turn).withColumn("share", share)
            .withColumn("share", F.max("share").over(Window.partitionBy()))
            .withColumn("target", F.least(cap.cast("double"), F.col("share") * F.col("weight")))
            .select("source", "source_size", "target"))


def mix_sources(docs: DataFrame, weight: Column | None = None, seed: int = 0,
                weights: tuple[int, ...] = WEIGHTS, most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """How often each row of ``docs`` (doc_id, text, source) enters the mix.

    Returns doc_id, source, size (words; a null or empty text has none), source_size, target (the source's
    words in the mix), copies and taken (copies times size). ``weight`` is a positive column by which documents
    are preferred in a source's last, partial epoch; by default prose is. Documents enter whole, so a source's
    taken words miss its target by half a document at most. Repeated rows count once each.
    """
    drawn = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11)
    key = -F.log((drawn + F.lit(0.5)) / F.lit(float(1 << 53))) / (prose_weight(F.col("text")) if weight is None else weight)
    sized = stored(docs.select(
        F.col("doc_id").cast("long"), F.col("source").cast("string"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"), key.alias("key")),
        "sized_documents")
    buckets = 1 + sized.count() // BUCKET_DOCUMENTS
    sized = sized.withColumn("bucket", F.floor(F.col("key") / (1 + F.col("key")) * buckets))

    of_bucket = stored(sized.groupBy("source", "bucket").agg(F.sum("size").alias("size")), "bucket_sizes")
    targets = (source_targets(of_bucket.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most_epochs)
               .withColumn("epochs", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)))
               .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")))
    before = F.sum("size").over(Window.partitionBy("source").orderBy("bucket")) - F.col("size")
    last = (of_bucket.withColumn("before", before).withColumnRenamed("source", "of")
            .join(targets.select("source", "rest"), F.col("of").eqNullSafe(F.col("source")))
            .filter("before < rest and rest <= before + size").select("of", F.col("bucket").alias("last"), "before"))
    plan = stored(targets.join(last, F.col("source").eqNullSafe(F.col("of")), "left").drop("of")
                  .withColumnRenamed("source", "of"), "source_targets")
    if plan.count() <= SOURCES_IN_MEMORY:
        plan = F.broadcast(plan)
    placed = sized.join(plan, F.col("source").eqNullSafe(F.col("of")))

    so_far = F.sum("size").over(Window.partitionBy("source").orderBy("key", "doc_id", "size")
                                .rowsBetween(Window.unboundedPreceding, 0))
    at_end = (placed.filter("bucket = last")
              .withColumn("once_more", F.col("before") + so_far - F.col("size") / 2 <= F.col("rest")))
    others = (placed.filter("last is null or bucket <> last")
              .withColumn("once_more", F.coalesce(F.col("bucket") < F.col("last"), F.lit(False))))
    copies = F.col("epochs") + F.col("once_more").cast("long")
    return (others.unionByName(at_end).withColumn("copies", copies)
            .select("doc_id", "source", "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))


def mixed_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The rows of ``docs`` as often as ``mix`` takes them, with the ``epoch`` (from 1) that each copy belongs to."""
    copies = mix.filter("copies > 0").select("doc_id", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("epoch"))
    return docs.join(copies, "doc_id").select(*(docs[x] for x in docs.columns), "epoch")


def mix_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """What the mix of the folder's sources takes of every document."""
    return mix_sources(read_documents(spark, folder)).select("doc_id", "size", "source_size", "target", "taken")
