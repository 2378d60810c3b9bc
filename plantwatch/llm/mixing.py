"""Mix sources to target shares by repeating whole documents.

A source's repetition rate is its target divided by its size. Each of its documents
is taken floor(rate) times, and once more with the rate's fraction as probability,
drawn from a hash of the document's id, so that reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantwatch.llm.text_columns import words
from plantwatch.plans.workspace import materialize
from plantwatch.sources.tables import read_table

#: Weights of the sources in the order of their names; repeated for further sources.
WEIGHTS = (5, 2, 1)
#: Size of the mix in relation to all documents, and of a source's target in relation to the source.
SHARE, MOST_REPEATED = 1.5, 2
#: Seeds that are tried for each source; the one whose draw comes nearest to its target is used.
SEEDS = 32


def sized(docs: DataFrame) -> DataFrame:
    """The documents with ``size``, the number of words of the text; 0 for a null text."""
    return docs.withColumn("size", F.size(words(F.col("text"))).cast("long"))


def source_targets(sizes: DataFrame) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from rows of ``source`` and ``size``.

    All targets together are SHARE times all sizes, shared by weight. No target exceeds
    MOST_REPEATED times its source: with sources ordered by the level at which they are
    full, one is full if the words left for it and its successors reach that level. Null
    is a source of its own, ordered last. Works on one row per source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (place % len(WEIGHTS) + 1).cast("int"))
    most = F.col("source_size") * MOST_REPEATED
    by_level = Window.orderBy(F.col("most") / F.col("weight"), F.asc_nulls_last("source"))
    before, onwards, every = by_level.rowsBetween(Window.unboundedPreceding, -1), by_level.rowsBetween(0, Window.unboundedFollowing), Window.partitionBy()
    left = F.sum("source_size").over(every) * SHARE - F.coalesce(F.sum("most").over(before), F.lit(0))
    weighed = sources.withColumn("weight", weight).withColumn("most", most)
    levelled = weighed.withColumn("full", left / F.sum("weight").over(onwards) >= F.col("most") / F.col("weight")).withColumn("all", F.sum("source_size").over(every))
    rest = F.col("all") * SHARE - F.sum(F.when(F.col("full"), F.col("most")).otherwise(0)).over(every)
    level = rest / F.sum(F.when(~F.col("full"), F.col("weight"))).over(every)
    target = F.when(F.col("full"), F.col("most")).otherwise(level * F.col("weight")).cast("double")
    return levelled.select("source", "source_size", target.alias("target"))


def _draw(seed: Column | int) -> Column:
    """A number from 0 up to 1 for the row's document and a seed."""
    seed = F.lit(seed).cast("int") if isinstance(seed, int) else seed
    return F.pmod(F.xxhash64("doc_id", seed), F.lit(1 << 40)) / float(1 << 40)


def _rate() -> Column:
    return F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))


def mixing_plan(sizes: DataFrame) -> DataFrame:
    """``source_targets`` with a ``seed`` per source, from rows of ``doc_id``, ``source`` and ``size``."""
    targets = materialize(source_targets(sizes), "source_targets")
    drawn = _with_source(sizes, targets).withColumn("rate", _rate())
    fraction = F.col("rate") - F.floor("rate")
    taken = [F.sum(F.col("size") * (F.floor("rate") + (_draw(seed) < fraction).cast("int"))).alias(f"t{seed}") for seed in range(SEEDS)]
    tried = drawn.groupBy("source", "source_size", "target").agg(*taken)
    nearest = F.array_min(F.array(*(F.struct(F.abs(F.col(f"t{s}") - F.col("target")).alias("off"), F.lit(s).alias("seed")) for s in range(SEEDS))))
    return materialize(tried.select("source", "source_size", "target", nearest["seed"].alias("seed")), "mixing_plan")


def _with_source(docs: DataFrame, plan: DataFrame) -> DataFrame:
    plan = plan.withColumnRenamed("source", "plan_source")
    return docs.join(plan, docs["source"].eqNullSafe(plan["plan_source"])).drop("plan_source")


def with_copies(sizes: DataFrame, plan: DataFrame) -> DataFrame:
    """The rows with their source's plan and ``copies``, how often the mix takes them."""
    rate = _rate()
    copies = F.floor(rate) + (_draw(F.col("seed")) < rate - F.floor(rate)).cast("int")
    return _with_source(sizes, plan).withColumn("copies", copies)


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: each document as often as it is taken, with the columns of ``docs``.

    Repeated rows of a document are taken equally often. Documents without words have
    no size and follow their source's rate like the others.
    """
    names = docs.columns
    rows = docs.select(F.struct(*names).alias("row"), "doc_id", "source", "text")
    plan = mixing_plan(materialize(sized(rows.drop("row")).drop("text"), "document_sizes"))
    taken = with_copies(rows.drop("text"), plan)
    return taken.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    sizes = materialize(sized(read_table(spark, data_dir, "documents")).select("doc_id", "source", "size"), "document_sizes")
    taken = with_copies(sizes, mixing_plan(sizes))
    return taken.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).cast("long").alias("taken"), "source")
