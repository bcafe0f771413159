"""Cluster vectors around centroids, looking only at the centroids a block of vectors can belong to.

Vectors are ordered along a Hilbert curve through the components that differ most, so that
neighbours on the curve are near each other, and packed into blocks with the smallest and
largest value of each component. In every round a centroid is ruled out for a whole block if
another one is nearer everywhere between those values. Vectors are then compared with the
centroids that are left. All arithmetic is on whole numbers and exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstar.llm.common import saved
from cabstar.sources.files import read_table

BLOCK_ROWS = 512
# The curve runs through this many components, in 2^7 steps each.
CURVE_AXES = 8
CURVE_BITS = 7
# Below this size, squared distances of up to 1,000 components are exact in floating point.
EXACT_BELOW = 1 << 20
LARGEST = float(np.finfo(np.float32).max)
# Sums travel as two parts, since whole numbers of this size have no column type.
PART = 1 << 62


def hilbert_places(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place on a Hilbert curve of each row of ``cells``, whose values have ``bits`` bits."""
    axes = cells.T.astype(np.int64)
    for bit in reversed(range(1, bits)):
        # Turn and mirror the cube of this size so that the curve enters where it left the last one.
        below = (1 << bit) - 1
        for axis in axes:
            upper = axis >> bit & 1 == 1
            swapped = np.where(upper, 0, (axes[0] ^ axis) & below)
            axis ^= swapped
            axes[0] ^= np.where(upper, below, swapped)
    for before, axis in zip(axes, axes[1:]):
        axis ^= before
    flips = np.zeros(len(cells), dtype=np.int64)
    for bit in range(1, bits):
        flips ^= np.where(axes[-1] >> bit & 1 == 1, (1 << bit) - 1, 0)
    places = np.zeros(len(cells), dtype=np.int64)
    for bit in reversed(range(bits)):
        for axis in axes ^ flips:
            places = places << 1 | axis >> bit & 1
    return places


def possible_centroids(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that may be nearest to some vector between ``low`` and ``high``."""
    lengths = (centroids ** 2).sum(axis=1)
    left = np.ones(len(centroids), dtype=bool)
    for rival in np.argsort(((centroids - (low + high) / 2) ** 2).sum(axis=1))[:4]:
        # How much nearer the rival is at least, from the corner that favours each centroid most.
        apart = centroids - centroids[rival]
        favour = 2 * np.where(apart > 0, apart * high, apart * low)
        rounding = 1e-12 * (lengths + lengths[rival] + np.abs(favour).sum(axis=1))
        left &= lengths - lengths[rival] - favour.sum(axis=1) <= rounding
    return np.flatnonzero(left)


def nearest(vectors: np.ndarray, centroids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """For each vector of whole numbers the first nearest centroid and the exact squared distance."""
    if max(np.abs(vectors).max(initial=0), max(abs(c) for centroid in centroids for c in centroid)) < EXACT_BELOW:
        matrix = np.array(centroids, dtype=np.float64)
        distances = (vectors ** 2).sum(axis=1)[:, None] - 2 * vectors @ matrix.T + (matrix ** 2).sum(axis=1)
        distances = distances.astype(np.int64)
    else:
        whole = np.frompyfunc(int, 1, 1)(vectors)
        distances = np.stack([((whole - np.array(centroid, dtype=object)) ** 2).sum(axis=1) for centroid in centroids], axis=1)
    chosen = distances.argmin(axis=1)
    return chosen, distances[np.arange(len(vectors)), chosen]


def _unpacked(data: bytes, width: int) -> np.ndarray:
    return np.frombuffer(data, dtype=np.float64).reshape(-1, width)


def _assigned(batches: Iterator[pa.RecordBatch], centroids: list[list[int]]):
    """Each block's ids and vectors, with the centroid and distance of every vector."""
    floats, width = np.array(centroids, dtype=np.float64), len(centroids[0])
    for batch in batches:
        for i in range(batch.num_rows):
            low, high, vectors = (_unpacked(batch[name][i].as_py(), width) for name in ("low", "high", "vectors"))
            left = possible_centroids(low[0], high[0], floats)
            chosen, distances = nearest(vectors, [centroids[k] for k in left])
            yield batch["ids"][i].values, vectors, left[chosen], distances


def _curve_blocks(vectors: DataFrame, width: int) -> DataFrame:
    """Blocks of vectors in the order of the curve, with their ids and extreme values."""
    def extremes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = batch["vector"].flatten().to_numpy().reshape(-1, width)
                yield pa.RecordBatch.from_pydict({"component": np.arange(width, dtype=np.int32),
                                                  "low": values.min(axis=0), "high": values.max(axis=0)})

    reach = vectors.select("vector").mapInArrow(extremes, "component int, low double, high double").groupBy("component").agg(
        F.min("low").alias("low"), F.max("high").alias("high"))
    # One row per component.
    widest = sorted(reach.collect(), key=lambda row: (row.low - row.high, row.component))[:CURVE_AXES]
    axes = [row.component for row in widest]
    lows, spans = np.array([row.low for row in widest]), np.array([row.high - row.low for row in widest])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["vector"].flatten().to_numpy().reshape(-1, width)[:, axes]
            cells = np.minimum((values - lows) / np.where(spans > 0, spans, 1) * (1 << CURVE_BITS), (1 << CURVE_BITS) - 1)
            places = pa.array(hilbert_places(cells, CURVE_BITS))
            yield pa.RecordBatch.from_arrays([*batch.columns, places], [*batch.schema.names, "place"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, BLOCK_ROWS):
                some = batch.slice(first, BLOCK_ROWS)
                values = np.floor(64 * some["vector"].flatten().to_numpy().reshape(-1, width))
                ids = pa.ListArray.from_arrays(pa.array([0, some.num_rows], pa.int32()), some["vec_id"])
                yield pa.RecordBatch.from_arrays(
                    [ids, *(pa.array([part.tobytes()]) for part in (values, values.min(axis=0), values.max(axis=0)))],
                    ["ids", "vectors", "low", "high"])

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    # Equal vectors have one place on the curve; their rows are told apart, so that they may lie in several tasks.
    placed = vectors.withColumn("row", F.monotonically_increasing_id())
    placed = placed.mapInArrow(place, f"vec_id {id_type}, vector array<double>, row long, place long")
    ordered = placed.repartitionByRange("place", "row").sortWithinPartitions("place", "row")
    return saved(ordered.mapInArrow(pack, f"ids array<{id_type}>, vectors binary, low binary, high binary"), "curve-blocks")


def _moved(blocks: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Each centroid moved to the floor of the mean of its vectors; one without vectors stays."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centroids), len(centroids[0])), dtype=object)
        counts = np.zeros(len(centroids), dtype=np.int64)
        for _, vectors, chosen, _ in _assigned(batches, centroids):
            large = np.abs(vectors).max() >= EXACT_BELOW
            for k in np.unique(chosen):
                members = vectors[chosen == k]
                counts[k] += len(members)
                sums[k] += np.frompyfunc(int, 1, 1)(members if large else members.sum(axis=0, keepdims=True)).sum(axis=0)
        used = [(k, i) for k in np.flatnonzero(counts) for i in range(sums.shape[1])]
        decimal = pa.decimal128(38, 0)
        yield pa.RecordBatch.from_arrays(
            [pa.array([k for k, _ in used], pa.int32()), pa.array([i for _, i in used], pa.int32()),
             pa.array([counts[k] for k, _ in used], pa.int64()),
             pa.array([Decimal(int(sums[k, i]) // PART) for k, i in used], decimal),
             pa.array([Decimal(int(sums[k, i]) % PART) for k, i in used], decimal)], ["cluster", "component", "n", "upper", "lower"])

    parts = blocks.mapInArrow(add_up, "cluster int, component int, n long, upper decimal(38,0), lower decimal(38,0)")
    moved = [list(centroid) for centroid in centroids]
    # One row per centroid and component.
    for row in parts.groupBy("cluster", "component").agg(*(F.sum(c).alias(c) for c in ("n", "upper", "lower"))).collect():
        moved[row.cluster][row.component] = (int(row.upper) * PART + int(row.lower)) // row.n
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int = 16, width: int = 64, rounds: int = 3, seed: int = 1,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Assign every vector to the nearest of ``clusters`` centroids, moved ``rounds`` times.

    Components become floor(64 * x). The first centroids are the vectors whose text
    ``seed:id`` has the smallest SHA-256 digests. Returns ``vec_id``, ``cluster``, ``distance`` (squared), its
    sums ``cluster_inertia`` and ``inertia`` over the cluster and over all, and ``centroid_sha256``,
    the digest of the last centroid's components joined by commas.

    Vectors of another ``width`` than asked for, and those that are NULL or hold a NULL, a non-finite
    component or one beyond single precision, take no part. Equal distances go to the smaller
    cluster number. A row without an id is clustered, but is among the first centroids only if
    there are too few others; repeated rows count each time. With fewer vectors than clusters, each is
    a centroid. A distance or sum beyond a long is NULL. An empty table gives no rows; other
    columns are ignored.
    """
    spark = vectors.sparkSession
    usable = F.forall(vector_col, lambda x: F.coalesce(F.abs(x) <= F.lit(LARGEST), F.lit(False))) & (F.size(vector_col) == width)
    kept = vectors.where(F.coalesce(usable, F.lit(False))).select(
        F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = kept.orderBy(digest.asc_nulls_last(), "vector").limit(clusters).collect()
    schema = f"vec_id {kept.schema['vec_id'].dataType.simpleString()}, cluster int, distance long"
    if not first:
        nothing = spark.createDataFrame([], schema)
        return nothing.withColumns({"cluster_inertia": F.lit(0).cast("long"), "inertia": F.lit(0).cast("long"),
                                    "centroid_sha256": F.lit("")})
    centroids = [[int(np.floor(64 * x)) for x in row.vector] for row in first]
    blocks = _curve_blocks(kept, width)
    for _ in range(rounds):
        centroids = _moved(blocks, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, chosen, distances in _assigned(batches, centroids):
            fitting = pa.array([int(d) if d < 1 << 63 else None for d in distances], pa.int64())
            yield pa.RecordBatch.from_arrays([ids, pa.array(chosen.astype(np.int32)), fitting], ["vec_id", "cluster", "distance"])

    assigned = saved(blocks.mapInArrow(assign, schema), "assigned-vectors")
    spelled = [(k, hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()) for k, centroid in enumerate(centroids)]
    by_cluster = assigned.groupBy("cluster").agg(
        F.when(F.count("distance") == F.count(F.lit(1)), F.sum(F.col("distance").cast("decimal(20,0)"))).alias("total"))
    # One row per cluster.
    totals = {row.cluster: row.total for row in by_cluster.collect()}
    inertia = None if None in totals.values() else sum(totals.values())

    def fitting(total: Decimal | None) -> int | None:
        return int(total) if total is not None and total < 1 << 63 else None

    known = spark.createDataFrame([(k, fitting(totals[k]), fitting(inertia), sha) for k, sha in spelled if k in totals],
                                  "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(known), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sixteen clusters of all embeddings."""
    return cluster_vectors(read_table(spark, data_dir, "embeddings"))
