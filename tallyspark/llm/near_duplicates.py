"""Near-duplicate documents by fast similarity sketching and exact checks.

Two documents are linked if their sets of five-word shingles overlap by at least
three quarters of their union.  Each set gets a sketch: in every round each
shingle is hashed to one coordinate, which keeps the smallest hash; a coordinate
keeps what the earliest round put there, and later rounds put all shingles at
one coordinate in turn, so every coordinate is filled.  Two sketches agree in
about as many coordinates as their sets are similar.  Documents that agree in a
whole band of coordinates are candidates; connected candidates form families,
and inside a family the full sets decide.

With bands of six coordinates and 40 bands, a pair that is just similar enough
shares no band once in 2,500 cases, a pair with similarity 0.8 once in 180,000.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.blocks import block_pairs
from tallyspark.llm.components import components
from tallyspark.llm.shingles import mix, shingle_sets
from tallyspark.llm.stages import stored

MIN_SIMILARITY_PERCENT = 75
BANDS = 40
BAND_ROWS = 6

# Documents of a family that are compared in one task, in blocks beyond that.
BLOCK_DOCUMENTS = 128

_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
_FRACTION = np.uint64((1 << 48) - 1)


def sketches(sets: list[np.ndarray], coordinates: int) -> np.ndarray:
    """One row of ``coordinates`` values per non-empty set of 64-bit hashes."""
    rows = len(sets)
    values = np.full(rows * coordinates, _EMPTY, dtype=np.uint64)
    shingles = np.concatenate(sets)
    row_of = np.repeat(np.arange(rows), [len(own) for own in sets])
    for turn in range(2 * coordinates):
        hashed = mix(shingles ^ mix(np.uint64([turn + 1])))
        kept = (hashed & _FRACTION) | np.uint64(turn << 48)
        if turn < coordinates:
            place = ((hashed >> np.uint64(48)) * np.uint64(coordinates)) >> np.uint64(16)
        else:
            place = np.uint64(turn - coordinates)
        np.minimum.at(values, row_of * coordinates + place.astype(np.int64), kept)
        open_rows = (values.reshape(rows, coordinates) == _EMPTY).any(axis=1)
        if not open_rows.any():
            break
        left = open_rows[row_of]
        if not left.all():
            shingles, row_of = shingles[left], row_of[left]
    return values.reshape(rows, coordinates)


def band_keys(values: np.ndarray, bands: int) -> np.ndarray:
    """One hash per band of each sketch."""
    parts = values.reshape(len(values), bands, -1)
    keys = np.broadcast_to(mix(np.arange(bands, dtype=np.uint64)), parts.shape[:2])
    for row in range(parts.shape[2]):
        keys = mix(keys ^ parts[:, :, row])
    return keys


def set_hash(own: np.ndarray) -> int:
    """One hash for a whole set of shingles."""
    return int(mix(np.array([mix(own).sum(dtype=np.uint64) ^ np.uint64(len(own))]))[0].astype(np.int64))


def sketch_documents(documents: DataFrame, bands: int = BANDS, band_rows: int = BAND_ROWS) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_hash`` and ``bands`` of each document."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, sets in shingle_sets(batch.column(1)):
                filled = [n for n, own in enumerate(sets) if len(own)]
                keys = [None] * len(sets)
                hashes = [None] * len(sets)
                if filled:
                    made = band_keys(sketches([sets[n] for n in filled], bands * band_rows), bands)
                    for n, own in zip(filled, made.astype(np.int64), strict=True):
                        keys[n], hashes[n] = own, set_hash(sets[n])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, len(sets)),
                        pa.array([len(own) for own in sets], pa.int64()),
                        pa.array(hashes, pa.int64()),
                        pa.array(keys, pa.list_(pa.int64())),
                    ],
                    names=["doc_id", "n_shingles", "set_hash", "bands"],
                )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, set_hash long, bands array<long>"
    )


def linked_groups(sets: list[np.ndarray], min_percent: int) -> list[int]:
    """For each set, the first set that it reaches by links between full sets.

    A set that joined a group is compared only with those that have not.
    """
    group = list(range(len(sets)))
    sizes = np.array([len(own) for own in sets])
    _, places = np.unique(np.concatenate(sets), return_inverse=True)
    edges = np.append(0, np.cumsum(sizes))
    member = np.zeros(int(places.max()) + 1, dtype=bool)
    open_sets = np.arange(len(sets))
    while len(open_sets) > 1:
        head, open_sets = int(open_sets[0]), open_sets[1:]
        waiting = [head]
        while waiting and len(open_sets):
            one = waiting.pop()
            own = places[edges[one] : edges[one + 1]]
            member[own] = True
            near = np.array(
                [
                    100 * shared >= min_percent * (sizes[one] + sizes[n] - shared)
                    for n in open_sets
                    for shared in [np.count_nonzero(member[places[edges[n] : edges[n + 1]]])]
                ]
            )
            member[own] = False
            for n in open_sets[near].tolist():
                group[n] = head
                waiting.append(n)
            open_sets = open_sets[~near]
    return group


def group_near_duplicates(
    documents: DataFrame,
    min_percent: int = MIN_SIMILARITY_PERCENT,
    bands: int = BANDS,
    band_rows: int = BAND_ROWS,
) -> DataFrame:
    """Group all ``documents`` (``doc_id``, ``text``) that links connect.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest doc_id
    reachable by links, its own included) and ``kept`` (whether that is its own).
    Null texts and texts without words have no shingles and stay alone; equal
    sets form one node however many documents have them; repeated rows come back
    as often; other columns are ignored.
    """
    sketched = stored(sketch_documents(documents, bands, band_rows))
    filled = sketched.where("n_shingles > 0")
    nodes = stored(filled.groupBy("set_hash").agg(F.min("doc_id").alias("node")))

    banded = filled.select("set_hash", F.explode("bands").alias("band"))
    shared = (
        banded.groupBy("band")
        .agg(F.min("set_hash").alias("low"), F.max("set_hash").alias("last"))
        .where("low <> last")
        .select("band", "low")
    )
    families = components(banded.join(shared, "band").select(F.col("set_hash").alias("high"), "low"))
    heads = families.select(F.col("component").alias("set_hash"), F.col("component").alias("family")).distinct()
    members = nodes.join(
        families.select(F.col("id").alias("set_hash"), F.col("component").alias("family")).unionAll(heads), "set_hash"
    )
    met = block_pairs(members, "family", "node", BLOCK_DOCUMENTS).select("family", "first_block", "last_block", "node")
    texts = documents.select(F.col("doc_id").cast("long").alias("node"), "text").join(met, "node")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("node").sort_values("node")
        sets = [own for _, some in shingle_sets(pa.array(rows["text"], pa.string())) for own in some]
        ids = rows["node"].to_numpy()
        links = pd.DataFrame({"high": ids, "low": ids[linked_groups(sets, min_percent)]})
        return links[links["high"] != links["low"]]

    links = texts.groupBy("family", "first_block", "last_block").applyInPandas(compare, "high long, low long")
    found = components(links)
    groups = nodes.join(found, nodes["node"] == found["id"], "left").select(
        "set_hash", F.coalesce("component", "node").alias("component_id")
    )
    grouped = filled.select("doc_id", "n_shingles", "set_hash").join(groups, "set_hash").drop("set_hash")
    alone = sketched.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return grouped.unionByName(alone).withColumn("kept", F.col("doc_id") == F.col("component_id"))
