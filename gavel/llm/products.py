"""The vectors with the largest inner products with each query vector, exactly, from sorted lists.

Each block of vectors has one list for every component, sorted by value.  A query
reads all lists from the end that raises its score.  The components read so far,
and the value that the lists have come down to, give every vector a lower and an
upper bound.  Reading stops once no vector can qualify any more but a few, which
then get their final scores.

How good a vector must be is known beforehand: the queries are searched among
themselves first, and the last of their best scores is a bound for the whole table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gavel.llm.vectors import exact, usable_vectors, whole_numbers
from gavel.session import stored

LEVELS = 4  # steps in which lists are read down to zero, and again as many from there to their end
FEW = 10  # times the vectors asked for: so many may be left when reading stops
_FOUND = "query bigint, query_id bigint, vec_id bigint, score bigint, own boolean"


class SortedLists:
    """One list per component over a block of vectors, readable from both ends."""

    def __init__(self, points: np.ndarray):
        self.points = points
        order = np.argsort(points, axis=0, kind="stable").T
        values = np.take_along_axis(points.T, order, 1)
        # For a positive weight the largest value comes first and is held negated, so that both lists ascend.
        self.rows = {1: np.ascontiguousarray(order[:, ::-1]), -1: np.ascontiguousarray(order)}
        self.keys = {1: np.ascontiguousarray(-values[:, ::-1]), -1: np.ascontiguousarray(values)}
        self.farthest = float(np.abs(points).max(initial=0))
        steps = np.quantile(np.abs(points), np.linspace(1, 0, LEVELS)) if points.size else np.zeros(1)
        self.levels = {level: self.depths(level) for level in (*steps, *-steps[::-1])}

    def depths(self, level: float) -> dict[int, list[int]]:
        """How many entries of each list, from either end, are at least ``level``."""
        return {side: [int(np.searchsorted(own, -level, "right")) for own in keys] for side, keys in self.keys.items()}

    def best(self, query: np.ndarray, k: int, least: float) -> tuple[np.ndarray, np.ndarray]:
        """Rows and scores of at least ``least``, among them the ``k`` best and all that tie with the last of these."""
        weights = np.abs(query).astype(np.float64)
        total, lists = weights.sum(), [(i, 1 if query[i] > 0 else -1) for i in np.flatnonzero(query)]
        slack = 1e-12 * total * self.farthest  # of rounding, where products are too large for exact floats
        score, met = np.zeros(len(self.points)), np.zeros(len(self.points))
        start = dict.fromkeys(lists, 0)
        # With a known least score, the lists are first read in one go to where nothing unmet could reach it.
        levels = [least / total - 1] if total and -self.farthest * total < least < np.inf else []
        for level in [*levels, *(v for v in self.levels if not levels or v < levels[0])]:
            depths = self.levels.get(level) or self.depths(level)
            stop = {(i, side): depths[side][i] for i, side in lists}
            if lists:
                rows = np.concatenate([self.rows[side][i, start[i, side] : stop[i, side]] for i, side in lists])
                weight = np.repeat([weights[i] for i, _ in lists], [stop[own] - start[own] for own in lists])
                keys = np.concatenate([self.keys[side][i, start[i, side] : stop[i, side]] for i, side in lists])
                score -= np.bincount(rows, weight * keys, len(score))
                met += np.bincount(rows, weight, len(score))
            start = stop
            lower = score - (total - met) * self.farthest
            if len(lower) >= k:
                least = max(least, np.partition(lower, len(lower) - k)[len(lower) - k] - slack)
            hopeful = score + (total - met) * level + slack >= least
            if level * total + slack < least and hopeful.sum() <= FEW * k:
                break
        left = np.flatnonzero(hopeful)
        final = self.points[left] @ query
        return left[final >= least], final[final >= least]


def _blocks(rows: DataFrame, prefix: str = "") -> DataFrame:
    """One row for each Arrow batch, holding each column as an array."""
    fields = ", ".join(f"{prefix}{name} array<{kind}>" for name, kind in rows.dtypes)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                held = [pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), column) for column in batch.columns]
                yield pa.RecordBatch.from_arrays(held, [f"{prefix}{name}" for name in batch.schema.names])

    return rows.mapInArrow(gather, fields)


def _search(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` best vectors for each query; every block of vectors meets every block of queries."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, lists = None, None
        for batch in batches:
            for at in range(batch.num_rows):
                ids, embedding, number, query_id, asked, least = (batch.column(i)[at].values for i in range(6))
                if last is None or not embedding.equals(last):
                    last, points = embedding, whole_numbers(embedding)
                    lists = None
                wanted = whole_numbers(asked)
                width = max(points.shape[1], wanted.shape[1])
                points, wanted = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (points, wanted))
                points, wanted = exact(points, wanted)
                if lists is None or lists.points.shape != points.shape or lists.points.dtype != points.dtype:
                    lists = SortedLists(points)
                rank = ids.fill_null(np.iinfo(np.int64).max).to_numpy(zero_copy_only=False)
                found = []
                for i, bound in enumerate(least.fill_null(np.iinfo(np.int64).min).to_pylist()):
                    rows, scores = lists.best(wanted[i], k, bound)
                    first = np.lexsort((rank[rows], -scores))[:k]
                    found.append((np.full(len(first), i), rows[first], scores[first], scores[first] == wanted[i] @ wanted[i]))
                query, row, score, itself = (np.concatenate(part) for part in zip(*found, strict=True))
                columns = [number.take(pa.array(query)), query_id.take(pa.array(query)), ids.take(pa.array(row)), pa.array(score.astype(np.int64))]
                same = pa.array(itself & (rank[row] == query_id.to_numpy(zero_copy_only=False)[query]))
                yield pa.RecordBatch.from_arrays([*columns, same], ["query", "query_id", "vec_id", "score", "own"])

    asked = _blocks(queries.select("query", "vec_id", "embedding", "least"), "asked_")
    pairs = _blocks(vectors.select("vec_id", "embedding")).crossJoin(asked)  # of blocks, not of rows
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("vec_id")))
    return pairs.mapInArrow(search, _FOUND).withColumn("place", place).where(F.col("place") <= k)


def top_products(vectors: DataFrame, k: int = 10, every: int = 100) -> DataFrame:
    """The ``k`` best vectors for each row whose ``vec_id`` is divisible by ``every``.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the inner
    product of the whole-number vectors.  Ties go to the smaller id, and rows
    without an id come last; these are found but ask nothing.  A query finds every
    row but its own: a repeated row finds its copies and is answered as often as
    it occurs.  Null vectors and vectors with null or non-finite components take no
    part.  A shorter vector counts as ending in zeros.
    """
    rows = usable_vectors(vectors)
    asked = rows.where(F.col("vec_id") % every == 0).hint("rebalance").withColumn("query", F.monotonically_increasing_id())
    asked = stored(asked, "queries")
    # The own row is among the best or below them, so one more than asked for is always enough.
    known = _search(asked, asked.withColumn("least", F.lit(None).cast("bigint")), k + 1)
    known = known.where(F.col("place") == k + 1).select("query", F.col("score").alias("least"))
    found = _search(rows, stored(asked.join(known, "query", "left").hint("rebalance"), "queries"), k + 1)
    own = F.min(F.when(F.col("own"), F.col("place"))).over(Window.partitionBy("query"))
    found = found.withColumn("own_place", F.coalesce(own, F.lit(k + 1))).where("place != own_place")
    return found.select("query_id", (F.col("place") - (F.col("place") > F.col("own_place")).cast("int")).alias("rank"), "vec_id", "score")
