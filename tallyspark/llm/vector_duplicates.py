"""Near-duplicate embeddings by a forest of random-projection trees.

Every tree splits the vectors again and again at the median of a random
projection.  Vectors near the median go to both sides (spill), so close vectors
are rarely parted, and the trees part different ones.  The splits are fitted on a
bounded sample and applied to every vector.  Vectors that meet in a leaf are
compared with each other exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.blocks import block_pairs
from tallyspark.llm.components import components
from tallyspark.llm.stages import stored

MIN_COSINE = 0.95
TREES = 6

# Share of the vectors on either side of a median that go to both sides.
SPILL = 0.08

# Vectors that a leaf should hold, and the most that are compared in one task
# before a leaf is split into blocks.
LEAF_VECTORS = 300
BLOCK_VECTORS = 400

# Vectors that the splits are fitted on, and how many of them a leaf must hold.
SAMPLE_VECTORS = 20_000
SAMPLE_PER_LEAF = 16


@dataclass
class Split:
    """An inner node: vectors up to ``high`` go left, those from ``low`` right."""

    direction: np.ndarray
    low: float
    high: float
    left: Split | int
    right: Split | int


def grow_tree(sample: np.ndarray, depth: int, rng: np.random.Generator, spill: float, leaf: int = 1) -> Split | int:
    """A tree over unit vectors; its leaves are numbered."""
    if depth == 0 or len(sample) < 2 * SAMPLE_PER_LEAF:
        return leaf
    direction = rng.standard_normal(sample.shape[1])
    places = sample @ direction
    low, middle, high = np.quantile(places, [0.5 - spill, 0.5, 0.5 + spill])
    left, right = places <= middle, places > middle
    return Split(
        direction,
        low,
        high,
        grow_tree(sample[left], depth - 1, rng, spill, 2 * leaf),
        grow_tree(sample[right], depth - 1, rng, spill, 2 * leaf + 1),
    )


def leaves_of(tree: Split | int, vectors: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each leaf with those of ``rows`` that reach it."""
    if isinstance(tree, int):
        yield tree, rows
        return
    places = vectors[rows] @ tree.direction
    yield from leaves_of(tree.left, vectors, rows[places <= tree.high])
    yield from leaves_of(tree.right, vectors, rows[places >= tree.low])


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: finite components, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & finite & F.exists(vector, lambda x: x != 0)


def unit_rows(vectors: pd.Series) -> np.ndarray:
    rows = np.stack([np.asarray(vector, dtype=np.float64) for vector in vectors])
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _first_reached(near: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the first row that it reaches."""
    first = np.arange(len(near))
    is_open = np.ones(len(near), dtype=bool)
    for head in range(len(near)):
        if not is_open[head]:
            continue
        is_open[head] = False
        waiting = [head]
        while waiting:
            new = np.flatnonzero(near[waiting.pop()] & is_open)
            is_open[new] = False
            first[new] = head
            waiting.extend(new.tolist())
    return first


def group_near_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, trees: int = TREES) -> DataFrame:
    """Link ``vectors`` (``vec_id``, ``embedding``) with a cosine of ``min_cosine`` or more.

    Returns ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest vec_id reachable by links, its own included)
    and ``kept`` (whether that is its own).  A linked pair is missed only if
    every tree parts it.  Null and zero vectors and those with null or
    non-finite components have no links; vectors of different lengths are never
    linked; equal vectors are one node however many rows have them; other
    columns are ignored.
    """
    rows = stored(
        vectors.select(
            F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector")
        )
        .withColumn("vector", F.when(usable(F.col("vector")), F.transform("vector", lambda x: x + F.lit(0.0))))
        .withColumn("key", F.when(F.col("vector").isNotNull(), F.xxhash64("vector")))
    )
    filled = rows.where("vector is not null")
    nodes = stored(
        filled.groupBy("key", "vector")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
        .withColumn("dimensions", F.size("vector"))
    )
    sample = (
        nodes.select("dimensions", "vector").orderBy(F.xxhash64("node"), "node").limit(SAMPLE_VECTORS).toPandas()
    )
    counts = {row["dimensions"]: row["count"] for row in nodes.groupBy("dimensions").count().collect()}
    forests = {}
    for dimensions, own in sample.groupby("dimensions"):
        depth = max(0, int(np.ceil(np.log2(counts[dimensions] / LEAF_VECTORS))))
        unit = unit_rows(own["vector"])
        forests[dimensions] = [
            grow_tree(unit, depth, np.random.default_rng(tree), SPILL) for tree in range(trees)
        ]

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for dimensions, own in batch.groupby("dimensions"):
                unit = unit_rows(own["vector"])
                leaves: list[list[int]] = [[] for _ in range(len(own))]
                for number, tree in enumerate(forests.get(dimensions, [1])):
                    for leaf, reached in leaves_of(tree, unit, np.arange(len(own))):
                        for row in reached.tolist():
                            leaves[row].append((number << 32) + leaf)
                yield own[["node", "copies", "dimensions"]].assign(vector=list(unit), leaves=leaves)

    placed = nodes.select("node", "copies", "dimensions", "vector").mapInPandas(
        assign, "node long, copies long, dimensions int, vector array<double>, leaves array<long>"
    )
    members = stored(placed.withColumn("leaf", F.explode("leaves")).withColumn("tree_leaf", F.struct("dimensions", "leaf")))
    meetings = block_pairs(members, "tree_leaf", "node", BLOCK_VECTORS)

    def compare(key: tuple, own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("node", ignore_index=True)
        unit = np.stack(own["vector"].tolist())
        near = unit @ unit.T >= min_cosine
        np.fill_diagonal(near, False)
        # A pair counts in the first leaf and pair of blocks where it meets.
        here = int(own["leaf"][0])
        earlier = {leaf for leaves in own["leaves"] for leaf in leaves if leaf < here}
        place = {leaf: n for n, leaf in enumerate(earlier)}
        was_in = np.zeros((len(own), len(place)), dtype=np.float32)
        for row, leaves in enumerate(own["leaves"]):
            was_in[row, [place[leaf] for leaf in leaves if leaf < here]] = 1
        new = near & (was_in @ was_in.T == 0)
        if key[1] != key[2]:
            block = own["block"].to_numpy()
            new &= block[:, None] != block[None, :]
        return pd.DataFrame(
            {
                "node": own["node"],
                "links": new @ own["copies"].to_numpy(),
                "low": own["node"].to_numpy()[_first_reached(near)],
            }
        )

    met = stored(
        meetings.groupBy("tree_leaf", "first_block", "last_block").applyInPandas(
            compare, "node long, links long, low long"
        )
    )
    found = components(met.select(F.col("node").alias("high"), "low"))
    links = met.groupBy("node").agg(F.sum("links").alias("links"))
    groups = (
        nodes.join(links, "node")
        .join(found.withColumnRenamed("id", "node"), "node", "left")
        .select(
            "key",
            "vector",
            (F.col("links") + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "node").alias("component_id"),
        )
    )
    grouped = filled.join(groups, ["key", "vector"]).select("vec_id", "n_links", "component_id")
    alone = rows.where("vector is null").select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")
    )
    return grouped.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))
