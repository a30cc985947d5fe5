"""Short codes for vectors: each part of a vector is replaced by the number of its nearest codebook entry.

The nearest entry is found with bit masks.  For every position of a part, the
codebook's values are sorted, and a mask for each prefix of that order tells which
entries lie in it.  A first distance to some entry bounds how far the nearest one
can be at any position; two masks give the entries in that range, and the AND over
all positions leaves the only entries that can be nearest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.llm.vectors import squared_distances, usable_vectors, whole_numbers
from gavel.session import stored

PROBES = 16  # entries that give the first radius
TILE = 256  # points whose candidates are compared together


class Codebook:
    """Entries of one part, with the masks of their sorted values."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        order = np.argsort(entries, axis=0, kind="stable").T
        self.values = np.ascontiguousarray(np.take_along_axis(entries.T, order, 1))
        self.masks = []
        for own in order:
            bits = np.tril(np.ones((len(entries) + 1, len(entries)), bool), -1)  # row r: the first r of the sorted values
            held = np.zeros((len(entries) + 1, -(-len(entries) // 64) * 64), bool)
            held[:, own] = bits
            self.masks.append(np.packbits(held, axis=1, bitorder="little").view(np.uint64))

    def candidates(self, points: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """Which entries lie within ``radius`` of each point at every position."""
        left = np.full((len(points), self.masks[0].shape[1]), ~np.uint64(0))
        for values, masks, own in zip(self.values, self.masks, points.T, strict=True):
            low, high = np.searchsorted(values, own - radius, "left"), np.searchsorted(values, own + radius, "right")
            left &= masks[high] ^ masks[low]
        return np.unpackbits(left.view(np.uint8), axis=1, bitorder="little")[:, : len(self.entries)].astype(bool)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each point, the first of several, and its squared distance."""
        probed = squared_distances(points, self.entries[:: max(1, len(self.entries) // PROBES)])
        near = self.candidates(points, np.sqrt(probed.min(axis=1)) * (1 + 1e-9))
        code, distance = np.empty(len(points), np.int64), np.empty(len(points), np.int64)
        # Points that met the same probe share most of their candidates.
        for rows in np.array_split(np.argsort(probed.argmin(axis=1), kind="stable"), -(-len(points) // TILE)) if len(points) else []:
            some = np.flatnonzero(near[rows].any(axis=0))
            squares = squared_distances(points[rows], self.entries[some])
            best = np.where(near[rows][:, some], squares, squares.max() + 1).argmin(axis=1)
            code[rows], distance[rows] = some[best], squares[np.arange(len(rows)), best]
        return code, distance


def _parts(column: pa.Array, books: list[Codebook]) -> list[np.ndarray]:
    return np.split(whole_numbers(column), len(books), axis=1)


def _sums(rows: DataFrame, books: list[Codebook]) -> DataFrame:
    """``n`` and the summed components ``s`` of the parts next to each ``entry`` of each ``part``."""
    width, size = books[0].entries.shape[1], len(books[0].entries)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(books), size, width + 1), np.int64)
        for batch in batches:
            for part, (book, points) in enumerate(zip(books, _parts(batch.column("embedding"), books), strict=True)):
                if len(points):
                    code = book.nearest(points)[0]
                    order = np.argsort(code, kind="stable")
                    entry, start = np.unique(code[order], return_index=True)
                    counted = np.insert(points[order].astype(np.int64), 0, 1, axis=1)
                    totals[part, entry] += np.add.reduceat(counted, start)
        part, entry = np.nonzero(totals[:, :, 0])
        used = totals[part, entry]
        columns = [pa.array(part.astype(np.int32)), pa.array(entry.astype(np.int32)), *(pa.array(c) for c in used.T)]
        yield pa.RecordBatch.from_arrays(columns, names)

    names = ["part", "entry", "n", *(f"s{i}" for i in range(width))]
    found = rows.select("embedding").mapInArrow(add, "part int, entry int, " + ", ".join(f"{c} bigint" for c in names[2:]))
    return found.groupBy("part", "entry").agg(*(F.sum(c).alias(c) for c in names[2:]))


def _coded(rows: DataFrame, books: list[Codebook]) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, errors = zip(*(b.nearest(p) for b, p in zip(books, _parts(batch.column("embedding"), books), strict=True)), strict=True)
            text = [own.tobytes().hex() for own in np.stack(codes, axis=1).astype(np.uint8)]
            made = [pa.array(text, pa.string()), pa.array(np.sum(errors, axis=0, dtype=np.int64))]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), *made], ["vec_id", "label", "code", "error"])

    return rows.mapInArrow(encode, f"vec_id bigint, label {dict(rows.dtypes)['label']}, code string, error bigint")


def encode_vectors(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> DataFrame:
    """The code of every vector, after ``rounds`` of fitting the codebooks to all vectors.

    Vectors count as whole numbers, floor(1024 x) in each component, and are cut
    into ``parts`` of equal length.  Each codebook starts as the parts of the
    vectors with the smallest ids; its entries then become the rounded-down means
    of the parts next to them, and unused ones stay.  Ties go to the first entry.
    Returns ``vec_id``, ``code`` (two hexadecimal digits for each part), ``error``
    (the squared distance to what the code stands for), ``label_error`` (summed over
    the rows with the same label) and ``codebooks_sha256``.

    Vectors that are null or hold null or non-finite components are left out.  All
    others must have the length of the first, a multiple of ``parts``; those that
    do not are returned without code and error.  Rows without an id are coded, too,
    and start an entry only if ids are too few; repeated rows each count.
    """
    if not 0 < entries <= 256:
        raise ValueError("two hexadecimal digits hold 1 to 256 entries")
    spark = vectors.sparkSession
    rows = usable_vectors(vectors, "label")
    by_id = F.asc_nulls_last("vec_id")
    fits = F.size("embedding") % parts == 0
    lead = rows.where(fits & (F.size("embedding") > 0)).select("vec_id", F.size("embedding").alias("n")).sort(by_id, "n").first()
    length = lead["n"] if lead else 0
    same = rows.where(F.size("embedding") == length)
    first = [r["embedding"] for r in same.sort(by_id, "embedding").limit(entries).collect()] if lead else []
    if not first:
        return rows.select("vec_id", *(F.lit(None).cast(t).alias(c) for c, t in (("code", "string"), ("error", "bigint"), ("label_error", "bigint"), ("codebooks_sha256", "string"))))
    centres = np.split(whole_numbers(pa.array(first, pa.list_(pa.float64()))), parts, axis=1)
    for _ in range(rounds):
        for r in _sums(same, [Codebook(c) for c in centres]).collect():
            centres[r["part"]][r["entry"]] = [total // r["n"] for total in r[3:]]
    coded = stored(_coded(same, [Codebook(c) for c in centres]), "codes")
    digest = hashlib.sha256(",".join(str(int(x)) for c in centres for x in c.ravel()).encode()).hexdigest()
    other = rows.where(F.size("embedding") != length).select("vec_id", "label", F.lit(None).cast("string").alias("code"), F.lit(None).cast("bigint").alias("error"))
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    found = coded.unionByName(other).join(by_label, F.col("label").eqNullSafe(F.col("_label")), "left")
    return found.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
