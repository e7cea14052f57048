"""Mixing of text sources to target weights, by repeating and sampling whole documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chamberflux.llm.texts import set_aside
from chamberflux.session import Workspace

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str = "text") -> Column:
    """Number of words; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def repeating_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """``source, weight``: the weights dealt in turn to the sources in order of their names, a null source last."""
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    pattern = F.array(*(F.lit(float(w)) for w in weights))
    return sources.select("source").distinct().select("source", pattern[place % len(weights)].alias("weight"))


def source_targets(sizes: DataFrame, weights: DataFrame, share: float, most_repeats: float) -> DataFrame:
    """``source, source_size, target`` from ``sizes(source, source_size)``, one row per source.

    ``share`` times all words are divided by weight. A target stops at
    ``most_repeats`` times its source's size and the rest goes to the others by
    weight, until none is above. That is one water level: with the sources in
    order of the level at which they stop, the level that uses everything up is
    the highest of those found by taking the sources before each as full.
    """
    limit = F.lit(most_repeats) * F.col("source_size")
    rows = sizes.alias("s").join(weights.alias("w"), F.col("s.source").eqNullSafe(F.col("w.source")))
    rows = rows.select("s.source", "source_size", "weight", limit.alias("limit"), (limit / F.col("weight")).alias("stop"))
    order = Window.orderBy("stop", "source")
    before = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    wanted = F.lit(share) * F.sum("source_size").over(everything)
    levels = rows.withColumn("level", (wanted - before) / open_weight)
    return levels.select("source", "source_size", F.least("limit", F.col("weight") * F.max("level").over(everything)).alias("target"))


def _draw(seed: Column | int, row: Column) -> Column:
    """A number from 0 up to 1 that depends on the seed and the row's hash only."""
    return F.shiftrightunsigned(F.xxhash64(seed if isinstance(seed, Column) else F.lit(seed), row), 11) / F.lit(float(1 << 53))


def plan_mix(docs: DataFrame, weights: DataFrame, share: float = 1.0, most_repeats: float = 2.0, seeds: int = 32) -> DataFrame:
    """All columns of ``docs(doc_id, text, source)`` and ``size, source_size, target, copies``.

    A source's repetition rate is its target over its size. Each document is
    taken as often as the whole part of the rate says, and once more with the
    rest as its probability. The draw comes from a hash of a seed, doc_id and
    text, so reruns agree and no row order matters; fully repeated rows share it.
    Of ``seeds`` seeds each source uses the one that brings it closest to its
    target, which matters where few long documents make up a source.

    Every source needs a positive weight in ``weights(source, weight)``; documents
    of a source without one are left out. Documents without words have size 0 and
    are copied like the others. Existing columns with the new names are replaced.
    """
    work = Workspace(docs.sparkSession)
    docs, restored = set_aside(docs, "doc_id", "text", "source")
    row = F.xxhash64("doc_id", "text")
    sizes = work.stage(docs.select("source", word_count().alias("size"), row.alias("row")), "sizes")
    targets = source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most_repeats)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = targets.withColumn("whole", F.floor(rate)).withColumn("rest", rate - F.floor(rate))
    targets = work.stage(targets.withColumnRenamed("source", "named"), "source-targets")
    same = F.col("source").eqNullSafe(F.col("named"))

    taken = [F.sum(F.when(_draw(seed, F.col("row")) < F.col("rest"), F.col("size")).otherwise(0)) for seed in range(seeds)]
    error = [F.struct(F.abs(sum_ - F.first("rest") * F.first("source_size")).alias("error"), F.lit(seed).alias("seed")) for seed, sum_ in enumerate(taken)]
    drawn = sizes.join(targets, same).groupBy("named").agg(F.array_min(F.array(*error))["seed"].alias("seed"))
    chosen = targets.join(drawn.withColumnRenamed("named", "_drawn"), F.col("named").eqNullSafe(F.col("_drawn"))).drop("_drawn")
    chosen = work.stage(chosen, "source-seeds")

    copies = F.col("whole") + F.when(_draw(F.col("seed"), row) < F.col("rest"), 1).otherwise(0)
    mixed = docs.withColumn("size", word_count()).join(chosen, same).withColumn("copies", copies.cast("long"))
    return restored(mixed, "size", "source_size", "target", "copies")


def mix_sources(docs: DataFrame, weights: DataFrame, share: float = 1.0, most_repeats: float = 2.0) -> DataFrame:
    """The mixed corpus: every document as often as ``plan_mix`` says, with the columns of ``docs``."""
    docs, restored = set_aside(docs, "doc_id", "text", "source")
    plan = plan_mix(docs, weights, share, most_repeats).filter("copies > 0")
    return restored(plan.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))))


def source_mix(spark, folder: str) -> DataFrame:
    """Words that a mix of 1.5 times the corpus takes from every document, sources weighted 5, 2, 1 in turn."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source")
    plan = plan_mix(docs, repeating_weights(docs, (5, 2, 1)), share=1.5)
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
