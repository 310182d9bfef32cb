"""Cluster vectors of whole numbers around centroids, exactly: the same input gives the same clusters everywhere.

Vectors are dealt into blocks.  In each dimension of a block only so many numbers occur, and a component is kept as
its place among them.  Each round, every block tabulates the squared difference of each occurring number to each
centroid; the distance of a vector is then the sum of one table entry for each dimension.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.documents import read
from riskframe.llm.stages import Stages

#: Most vectors of a block; with 64 dimensions it takes two megabytes.
BLOCK = 1 << 14
#: Components must be smaller than this, so that squared distances fit into 64 bits.
LARGEST = 1 << 26


@dataclass(frozen=True)
class Clusters:
    """Centroids in order, the summed distance of each one's vectors, and the vectors (vec_id, cluster, distance)."""

    centroids: list[list[int]]
    inertia: list[int]
    vectors: DataFrame


def whole_vectors(vectors: DataFrame, dimensions: int, scale: int, column: str = "embedding") -> DataFrame:
    """Rows (vec_id, values): each component x as floor(scale * x), ``values`` holding 32-bit numbers.

    Vectors that are NULL, have another number of components, or hold a component that is NULL or not finite are
    left out.  Components too large for exact distances are an error.
    """

    def convert(batches):
        for batch in batches:
            lists = batch.column("vector")
            lists = lists.filter(pa.compute.equal(pa.compute.list_value_length(lists), dimensions))
            ids = batch.column("vec_id").filter(pa.compute.equal(pa.compute.list_value_length(batch.column("vector")), dimensions))
            components = lists.flatten().fill_null(float("nan")).to_numpy(zero_copy_only=False).reshape(-1, dimensions)
            fit = np.isfinite(components).all(axis=1)
            values = np.floor(components[fit] * scale)
            if values.size and np.abs(values).max() >= LARGEST:
                raise ValueError("a component is too large for exact distances")
            rows = [row.tobytes() for row in values.astype(np.int32)]
            yield pa.RecordBatch.from_arrays([ids.filter(pa.array(fit)), pa.array(rows, pa.binary())], ["vec_id", "values"])

    chosen = vectors.select("vec_id", F.col(f"`{column}`").cast("array<double>").alias("vector"))
    return chosen.mapInArrow(convert, "vec_id long, values binary")


def _to_blocks(vectors: DataFrame, dimensions: int) -> DataFrame:
    """One row per block: its ids, how many numbers occur in each dimension, these numbers, and each component's place."""

    def pack(batches):
        for batch in batches:
            for low in range(0, len(batch), BLOCK):
                part = batch.slice(low, BLOCK)
                values = np.frombuffer(b"".join(part.column("values").to_pylist()), np.int32).reshape(-1, dimensions)
                found = [np.unique(values[:, d], return_inverse=True) for d in range(dimensions)]
                content = {
                    "ids": pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), part.column("vec_id")),
                    "sizes": [np.array([len(numbers) for numbers, _ in found], np.int32).tobytes()],
                    "numbers": [np.concatenate([numbers for numbers, _ in found]).astype(np.int32).tobytes()],
                    "places": [np.stack([places for _, places in found]).astype(np.uint16).tobytes()],
                }
                yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in content.values()], list(content))

    return vectors.mapInArrow(pack, "ids array<long>, sizes binary, numbers binary, places binary")


def _blocks(batches):
    """The blocks of Arrow batches, one at a time: ids, values by dimension, places by dimension."""
    for batch in batches:
        for k in range(len(batch)):
            row = {name: batch.column(name)[k] for name in batch.schema.names}
            sizes = np.frombuffer(row["sizes"].as_py(), np.int32)
            numbers = np.split(np.frombuffer(row["numbers"].as_py(), np.int32).astype(np.int64), np.cumsum(sizes)[:-1])
            yield row["ids"].values, numbers, np.frombuffer(row["places"].as_py(), np.uint16).reshape(len(sizes), -1)


def _nearest(numbers: list[np.ndarray], places: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each vector (the smallest of equally near ones), and its squared distance."""
    distances = np.zeros((places.shape[1], len(centroids)), dtype=np.int64)
    for d, occurring in enumerate(numbers):
        table = (occurring[:, None] - centroids[None, :, d]) ** 2
        distances += table[places[d]]
    nearest = distances.argmin(axis=1)
    return nearest, distances[np.arange(len(nearest)), nearest]


def _sums(blocks: DataFrame, centroids: list[list[int]]) -> dict[int, list[int]]:
    """For each centroid that has vectors: the sum of their distances, their number, and their sum by dimension.

    Each partition adds up its own vectors, so a few numbers for each partition are shuffled.
    """
    targets = np.array(centroids, dtype=np.int64)
    width = 2 + targets.shape[1]

    def add(batches):
        total = np.zeros((len(targets), width), dtype=np.int64)
        for _, numbers, places in _blocks(batches):
            nearest, distance = _nearest(numbers, places, targets)
            np.add.at(total[:, 0], nearest, distance)
            total[:, 1] += np.bincount(nearest, minlength=len(targets))
            for d, occurring in enumerate(numbers):
                # Whole numbers below 2**53 stay exact in the float64 sums of bincount.
                sums = np.bincount(nearest, weights=occurring[places[d]], minlength=len(targets))
                total[:, 2 + d] += sums.astype(np.int64)
        cluster, place = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cluster), pa.array(place), pa.array(total[cluster, place])], ["cluster", "place", "part"])

    parts = blocks.mapInArrow(add, "cluster long, place long, part long")
    found: dict[int, list[int]] = {}
    for row in parts.groupBy("cluster", "place").agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("total")).collect():
        found.setdefault(row["cluster"], [0] * width)[row["place"]] = int(row["total"])
    return found


def cluster_vectors(
    vectors: DataFrame, stages: Stages, clusters: int = 8, rounds: int = 10, seed: int = 3, dimensions: int = 64, scale: int = 1024
) -> Clusters:
    """Cluster the column ``embedding`` of ``vectors`` (vec_id, embedding) after ``whole_vectors``.

    The first centroids are the vectors whose ids, hashed with ``seed``, come first.  Each round gives every vector to
    its nearest centroid and moves each centroid that has vectors to their mean, rounded down.  With fewer vectors than
    ``clusters`` there are fewer centroids; without any vector the result is empty.  Repeated rows count each time.
    Vectors with a NULL id are clustered but start no cluster before others do.
    """
    whole = stages.write("vectors", whole_vectors(vectors, dimensions, scale))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = whole.orderBy(order.asc_nulls_last(), "values").limit(clusters).collect()
    centroids = [np.frombuffer(row["values"], np.int32).tolist() for row in first]
    blocks = stages.write("blocks", _to_blocks(whole, dimensions))
    stages.remove("vectors")
    found: dict[int, list[int]] = {}
    for done in range(rounds + 1 if centroids else 0):
        found = _sums(blocks, centroids)
        if done < rounds:
            moved = [[s // found[c][1] for s in found[c][2:]] if c in found else old for c, old in enumerate(centroids)]
            if moved == centroids:  # further rounds change nothing
                break
            centroids = moved
    targets = np.array(centroids, dtype=np.int64)

    def assign(batches):
        for ids, numbers, places in _blocks(batches):
            nearest, distance = _nearest(numbers, places, targets)
            yield pa.RecordBatch.from_arrays([ids, pa.array(nearest.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    inertia = [found[c][0] if c in found else 0 for c in range(len(centroids))]
    return Clusters(centroids, inertia, blocks.mapInArrow(assign, "vec_id long, cluster int, distance long"))


def cluster_report(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster, distance and summed distances of every usable vector, with a digest of its centroid."""
    found = cluster_vectors(read(spark, tables, "embeddings"), Stages(spark, "clusters"))
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in found.centroids]

    def pick(values: list, kind: str):
        return F.element_at(F.array(*map(F.lit, values)).cast(f"array<{kind}>"), F.col("cluster") + 1) if values else F.lit(None).cast(kind)

    return found.vectors.select(
        "vec_id",
        "cluster",
        "distance",
        pick(found.inertia, "long").alias("cluster_inertia"),
        F.lit(sum(found.inertia)).cast("long").alias("inertia"),
        pick(digests, "string").alias("centroid_sha256"),
    )
