"""Connected components: inside one task with NumPy, and of a whole edge table with joins."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chamberflux.session import Workspace


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of complete groups, and where each group starts, from batches sorted by ``keys``.

    A group that goes on in the next batch is held back until it ends.
    """
    held: list[pa.RecordBatch] = []

    def starts(table: pa.Table) -> np.ndarray:
        new = np.zeros(len(table), bool)
        new[:1] = True
        for key in keys:
            column = table[key].combine_chunks()
            new[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
        return np.flatnonzero(new)

    for batch in batches:
        if not len(batch):
            continue
        last = held[-1] if held else None
        held.append(batch)
        if last is not None and all(last[k][-1] == batch[k][-1] for k in keys):
            continue
        table = pa.Table.from_batches(held)
        begin = starts(table)
        if len(begin) > 1:
            yield table[: begin[-1]].combine_chunks(), begin[:-1]
        held = table[begin[-1] :].combine_chunks().to_batches()
    if held:
        table = pa.Table.from_batches(held).combine_chunks()
        yield table, starts(table)


def connect(count: int, similar: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """For each of ``count`` members, the first member of its connected component.

    ``similar(member, others)`` says which others it is linked with. Members are
    visited in breadth, each compared only with those not reached so far, so a
    group of copies shrinks at the first comparison and no link is missed.
    """
    root = np.arange(count)
    rest = np.arange(count)
    while len(rest):
        first, rest = rest[0], rest[1:]
        queue = [first]
        while queue and len(rest):
            linked = similar(queue.pop(), rest)
            found = rest[linked]
            if len(found):
                root[found] = first
                queue.extend(found)
                rest = rest[~linked]
    return root


def block_pairs(groups_blocks: str, member: str) -> list:
    """Columns ``block_a, block_b``: every pair of a group's blocks that holds this member.

    A member falls in one of ``groups_blocks`` blocks by its hash and meets the
    members of each block in one task, so no task takes more than two blocks.
    """
    own = F.pmod(F.xxhash64(member), F.col(groups_blocks))
    others = F.sequence(F.lit(0).cast("long"), F.col(groups_blocks) - 1)
    return F.explode(F.transform(others, lambda x: F.struct(F.least(own, x).alias("block_a"), F.greatest(own, x).alias("block_b"))))


def components(edges: DataFrame, work: Workspace) -> DataFrame:
    """``node, root`` for every node of ``edges(a, b)``: root is the smallest node of its component.

    Alternates two steps until all components are stars: link the larger
    neighbours of each node to the smallest one, then the smaller ones. Edges
    never grow in number and the rounds grow with the logarithm of the longest
    path. Roots themselves are in the result.
    """
    ordered = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = work.stage(ordered.distinct(), "links")
    while True:
        degree = links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionAll(
            links.select(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))
        )
        tangled = degree.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).filter("up > 1 or up > 0 and down > 0")
        if tangled.isEmpty():
            roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(roots)
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.filter("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = work.stage(small.unionAll(least.select("a", F.col("m").alias("b"))).distinct(), "links")
