"""Centroid clustering of whole-number vectors by counting bits.

A vector has 64 components.  Bit plane j of it is one 64-bit word that holds bit j of
every component, in two's complement, so the last plane counts negatively.  The dot
product of two vectors is then the number of common bits of every pair of their planes,
weighted by the planes' places, and squared distances follow from it.  All of this is
whole-number arithmetic, so results do not depend on how the rows are dealt out.

Vectors are packed once.  Each round reads the packed planes, and every task returns one
row of sums for each cluster.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMPONENTS = 64
#: Components are smaller than this, so that every squared distance fits in 64 bits.
LIMIT = 1 << 27

PACKED = "id long, planes array<long>, square long"


def to_planes(vectors: np.ndarray) -> np.ndarray:
    """Bit planes of whole numbers, a row of unsigned words for each vector; the last plane is the sign."""
    bits = max(int(np.abs(vectors).max(initial=0)).bit_length(), 1)
    planes = np.empty((len(vectors), bits + 1), np.uint64)
    for place in range(bits + 1):
        packed = np.packbits((vectors >> place & 1).astype(np.uint8), axis=1, bitorder="little")
        planes[:, place] = packed.view("<u8")[:, 0]
    return planes


def weights(planes: np.ndarray) -> list[int]:
    """What a bit in each plane counts."""
    last = planes.shape[-1] - 1
    return [1 << place for place in range(last)] + [-1 << last]


def dot_products(planes: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The dot product of every row of ``planes`` with the one vector whose planes are ``other``."""
    total = np.zeros(len(planes), np.int64)
    for column, weight in zip(planes.T, weights(planes)):
        for word, other_weight in zip(other, weights(other)):
            if word:
                total += weight * other_weight * np.bitwise_count(column & word).astype(np.int64)
    return total


def component_sums(planes: np.ndarray) -> np.ndarray:
    """The sum of the vectors, component by component."""
    total = np.zeros(COMPONENTS, np.int64)
    for column, weight in zip(planes.T, weights(planes)):
        bits = np.unpackbits(np.ascontiguousarray(column, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        total += weight * bits.sum(axis=0, dtype=np.int64)
    return total


def nearest(planes: np.ndarray, squares: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of every vector, the first of equally near ones, and its squared distance."""
    distances = np.stack(
        [squares - 2 * dot_products(planes, own) + int(centroid @ centroid) for centroid, own in zip(centroids, to_planes(centroids))]
    )
    clusters = distances.argmin(axis=0)
    return clusters, distances[clusters, np.arange(len(planes))]


def _pack(batches: Iterator[pa.RecordBatch], scale: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = batch.column(1).cast(pa.list_(pa.float64()))
        lengths = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        right = lengths == COMPONENTS
        values = vectors.filter(pa.array(right)).flatten().to_numpy(zero_copy_only=False).reshape(-1, COMPONENTS)
        with np.errstate(over="ignore"):
            values = np.floor(values * scale)
        fits = (np.abs(values) < LIMIT).all(axis=1)  # false for nulls too, which are read as not a number
        values = values[fits].astype(np.int64)
        planes = to_planes(values)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0).filter(pa.array(right)).filter(pa.array(fits)),
                _lists(planes.view(np.int64)),
                pa.array((values * values).sum(axis=1)),
            ],
            names=["id", "planes", "square"],
        )


def _lists(rows: np.ndarray) -> pa.ListArray:
    ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.ravel()))


def _planes_of(column: pa.ListArray) -> np.ndarray:
    """The packed planes as one array; rows with fewer planes repeat their sign, which keeps their value."""
    lengths = column.value_lengths().to_numpy()
    planes = np.empty((len(column), lengths.max(initial=1)), np.int64)
    for length in np.unique(lengths):
        same = lengths == length
        planes[same, :length] = column.filter(pa.array(same)).flatten().to_numpy().reshape(-1, length)
        planes[same, length:] = planes[same, length - 1 : length]
    return planes.view(np.uint64)


def pack_vectors(vectors: DataFrame, scale: int = 1024, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Vectors as planes of ``floor(scale * x)``: ``id``, ``planes`` and ``square``, the sum of squares.

    Vectors without exactly 64 components, and those with a null, a non-finite or a
    component too large for exact distances (2**27 after scaling), are left out.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    return rows.mapInArrow(lambda batches: _pack(batches, scale), PACKED)


def first_centroids(packed: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose ``<seed>:<id>`` has the smallest SHA-256, in that order; of one id, those of smaller planes."""
    mark = F.sha2(F.concat_ws(":", F.lit(seed), "id"), 256)
    rows = packed.orderBy(mark, "id", "planes").limit(clusters).select("planes").collect()
    planes = [np.array([row.planes], np.int64).view(np.uint64) for row in rows]
    return np.array([component_sums(own) for own in planes], np.int64).reshape(-1, COMPONENTS)


def cluster_sums(packed: DataFrame, centroids: np.ndarray) -> dict[int, tuple[int, int, list[int]]]:
    """For each cluster with vectors: how many it has, their distances' sum and the sums of their components."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, list[int]] = {}
        for batch in batches:
            if not batch.num_rows:
                continue
            planes = _planes_of(batch.column("planes"))
            clusters, distances = nearest(planes, batch.column("square").to_numpy(), centroids)
            for cluster in np.unique(clusters).tolist():
                own = clusters == cluster
                sums = [int(own.sum()), sum(distances[own].tolist()), *component_sums(planes[own]).tolist()]
                totals[cluster] = [a + b for a, b in zip(sums, totals.get(cluster, [0] * len(sums)))]
        sums = pa.array(totals.values(), pa.list_(pa.decimal128(38)))
        yield pa.RecordBatch.from_arrays([pa.array(totals, pa.int32()), sums], names=["cluster", "sums"])

    rows = packed.select("planes", "square").mapInArrow(add_up, "cluster int, sums array<decimal(38,0)>")
    columns = [F.sum(F.col("sums")[i]).alias(f"sum{i}") for i in range(COMPONENTS + 2)]
    found = {}
    for cluster, *totals in rows.groupBy("cluster").agg(*columns).collect():
        size, distance, *components = map(int, totals)
        found[cluster] = (size, distance, components)
    return found


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, seed: int = 3, scale: int = 1024,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Cluster all vectors around ``clusters`` centroids, exactly.

    The centroids start as vectors chosen by a hash of their ids.  Each round assigns every
    vector to the nearest centroid, the first of equally near ones, and moves each centroid
    that has vectors to the floor of their mean; then vectors are assigned once more.

    Returns the id column, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and
    ``inertia`` (distances summed over the cluster and over all) and ``centroid``.  Vectors
    that :func:`pack_vectors` leaves out are missing.  Null and repeated ids count as rows of
    their own.  With fewer vectors than ``clusters`` there are fewer centroids; an empty table
    gives an empty result.  Other columns are not carried, so their names cannot clash.
    """
    packed = pack_vectors(vectors, scale, id_col, vector_col).checkpoint()
    centroids = first_centroids(packed, clusters, seed)
    for _ in range(rounds):
        for cluster, (size, _, sums) in cluster_sums(packed, centroids).items():
            centroids[cluster] = [total // size for total in sums]
    inertia = {cluster: distance for cluster, (_, distance, _) in cluster_sums(packed, centroids).items()}

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found, distances = nearest(_planes_of(batch.column("planes")), batch.column("square").to_numpy(), centroids)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), pa.array(found, pa.int32()), pa.array(distances)], names=["id", "cluster", "distance"]
                )

    spark = vectors.sparkSession
    about = [(cluster, distance, sum(inertia.values()), centroids[cluster].tolist()) for cluster, distance in inertia.items()]
    about = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    assigned = packed.mapInArrow(assign, "id long, cluster int, distance long").join(F.broadcast(about), "cluster")
    return assigned.select(F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid")
