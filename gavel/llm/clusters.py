"""Clusters of vectors around centroids, with bounds that skip most distances.

A vector keeps its distances to all centroids from the round in which it was last
compared with them.  Since then a centroid has moved by the norm of its total
displacement, which is often far less than the sum of its steps; no distance can
have changed by more.  Only vectors whose own centroid might no longer be the
nearest by these bounds are compared with all centroids again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.llm.vectors import SCALE, squared_distances, usable_vectors, whole_numbers
from gavel.session import stored

_STATE = "vec_id bigint, embedding {kind}, cluster int, compared int, distances array<double>"
_RESULT = "vec_id bigint, cluster int, distance bigint, cluster_inertia bigint, inertia bigint, centroid_sha256 string"


def reassign(points: np.ndarray, cluster: np.ndarray, compared: np.ndarray, distances: np.ndarray, history: np.ndarray) -> np.ndarray:
    """Bring ``cluster``, ``compared`` and ``distances`` up to the last centroids of ``history``; returns which rows were compared again.

    ``distances`` are those of the round in ``compared`` (-1: none yet).  Ties go
    to the smaller cluster.
    """
    moved = np.sqrt(((history[-1] - history) ** 2).sum(axis=2))[compared]
    rows = np.arange(len(points))
    upper = distances[rows, cluster] + moved[rows, cluster]
    lower = distances - moved
    lower[rows, cluster] = np.inf
    # The margin covers rounding; a tie always counts as a failure.
    failed = (compared < 0) | (upper * (1 + 1e-9) + 1e-6 >= lower.min(axis=1))
    squares = squared_distances(points[failed], history[-1])
    cluster[failed], compared[failed], distances[failed] = squares.argmin(axis=1), len(history) - 1, np.sqrt(squares)
    return failed


def _advance(state: DataFrame, history: np.ndarray) -> DataFrame:
    def advance(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, compared = (batch.column(name).to_numpy().copy() for name in ("cluster", "compared"))
            distances = batch.column("distances").flatten().to_numpy().reshape(-1, history.shape[1]).copy()
            reassign(whole_numbers(batch.column("embedding")), cluster, compared, distances, history)
            ends = pa.array(np.arange(len(cluster) + 1, dtype=np.int32) * history.shape[1])
            made = [pa.array(cluster), pa.array(compared), pa.ListArray.from_arrays(ends, pa.array(distances.ravel()))]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("embedding"), *made], batch.schema.names)

    return state.mapInArrow(advance, state.schema)


def _measured(state: DataFrame, centroids: np.ndarray) -> DataFrame:
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = whole_numbers(batch.column("embedding")) - centroids[batch.column("cluster").to_numpy()]
            distance = pa.array((away.astype(np.int64) ** 2).sum(axis=1))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("cluster"), distance], ["vec_id", "cluster", "distance"])

    return state.mapInArrow(measure, "vec_id bigint, cluster int, distance bigint")


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, seed: int = 3, dimensions: int = 64) -> DataFrame:
    """The cluster of every vector after ``rounds`` of moving the centroids.

    Vectors count as whole numbers, floor(1024 x) in each component.  The
    centroids start as the vectors whose ids have the smallest SHA-256 with the
    ``seed``, and then become the rounded-down means of their vectors; an empty one
    stays.  Returns ``vec_id``, ``cluster``, ``distance`` (squared),
    ``cluster_inertia``, ``inertia`` and ``centroid_sha256``.  Vectors that are null,
    have another number of components, or hold null or non-finite ones are left
    out.  Rows without an id take part but start a centroid only if ids are too
    few; repeated rows each count.  Fewer vectors than clusters give fewer clusters.

    The state of the current round is kept by the executors; what a lost one held
    is computed again from the input and the centroids of all rounds.
    """
    spark = vectors.sparkSession
    rows = usable_vectors(vectors).where(F.size("embedding") == dimensions)
    by_hash = F.asc_nulls_last(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256))
    first = [r["embedding"] for r in rows.sort(by_hash, "embedding").limit(clusters).collect()]
    if not first:
        return spark.createDataFrame([], _RESULT)
    history = whole_numbers(pa.array(first, pa.list_(pa.float64())))[None]
    known = F.array_repeat(F.lit(0.0), len(first))
    state = rows.select("*", F.lit(0).alias("cluster"), F.lit(-1).alias("compared"), known.alias("distances"))
    state = state.to(spark.createDataFrame([], _STATE.format(kind=dict(rows.dtypes)["embedding"])).schema)
    sums = [F.sum(F.floor(F.col("embedding")[i].cast("double") * SCALE)).alias(f"s{i}") for i in range(dimensions)]
    for _ in range(rounds):
        before, state = state, _advance(state, history).persist()
        centroids = history[-1].copy()
        for r in state.groupBy("cluster").agg(F.count("*").alias("n"), *sums).collect():
            centroids[r["cluster"]] = [r[f"s{i}"] // r["n"] for i in range(dimensions)]
        history = np.concatenate([history, centroids[None]])
        before.unpersist()
    placed = stored(_measured(_advance(state, history), history[-1]), "clusters")
    state.unpersist()
    inertia = {r["cluster"]: r["inertia"] for r in placed.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(str(int(x)) for x in c).encode()).hexdigest() for c in history[-1]]
    totals = [(c, own, sum(inertia.values()), digests[c]) for c, own in inertia.items()]
    totals = spark.createDataFrame(totals, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return placed.join(F.broadcast(totals), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
