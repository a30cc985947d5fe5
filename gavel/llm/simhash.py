"""Near-duplicate documents by SimHash, linked through the anchors of a covering code.

A fingerprint has 64 bits.  Two fingerprints that differ in at most ``distance``
bits differ in at most ``distance // 3`` bits on one of three segments.  Each
segment has a linear code of covering radius 1, the anchors: every segment value
lies within one bit of an anchor.  Fingerprints are copied to every anchor within
covering radius plus segment threshold, so any two close fingerprints meet at the
anchor nearest to either of them, and only fingerprints at one anchor are compared.

Three segments have 131,072 anchors or more each, at which the fingerprints of a
very large corpus would crowd.  Two segments find the same links with eight times
as many copies, but over 134 million anchors each.
"""

from __future__ import annotations

import itertools
from functools import reduce

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.llm.batches import documents_of, with_text_columns
from gavel.llm.components import component_roots
from gavel.llm.skew import join_uneven, split_by_keys
from gavel.session import checkpoint_root

SEED = 42
BITS = 64
FARTHEST = 5  # bits of distance that the codes cover with few enough copies
CROWDED = 1 << 27  # distinct fingerprints from which comparing them costs more than copying them to longer segments
_BLOCK = 500_000  # shingles counted at once


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """The signed 64-bit SimHash of a text's word shingles; 0 without a word.

    A-Z are lower-cased, words are separated by ASCII white space, and a text
    shorter than a shingle counts as one.  A bit is set if it is set in more than
    half of the shingles' XXH64 values.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[: len(words) - size + 1].tolist()
    stops = ends[size - 1 :].tolist()
    hashed, ones = xxhash.xxh64_digest, np.zeros(64, np.int64)
    for at in range(0, len(starts), _BLOCK):
        digests = b"".join([hashed(joined[a:b], SEED) for a, b in zip(starts[at : at + _BLOCK], stops[at : at + _BLOCK], strict=True)])
        ones += np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``fp``, the fingerprint of each document, in place of its text."""
    return with_text_columns(docs, "text", lambda: lambda texts: {"fp": [fingerprint(t, shingle) for t in texts]}, {"fp": "bigint"})


def parity_checks(width: int) -> int:
    """Checks of the largest code of covering radius 1 on ``width`` bits."""
    return (width + 1).bit_length() - 1


def anchor_offsets(width: int, reach: int) -> list[list[int]]:
    """For each syndrome of a segment's code, what to flip to get to the anchors within ``reach`` bits.

    With c checks, bit i of a value is checked by the binary digits of
    1 + i mod (2^c - 1), so every syndrome is that of a single bit and the covering
    radius is 1.  The nearest anchor comes first.
    """
    syndromes = 2 ** parity_checks(width)
    columns = [1 + i % (syndromes - 1) for i in range(width)]
    found: list[list[int]] = [[] for _ in range(syndromes)]
    for weight in range(reach + 1):
        for bits in itertools.combinations(range(width), weight):
            syndrome = 0
            for bit in bits:
                syndrome ^= columns[bit]
            found[syndrome].append(sum(1 << bit for bit in bits))
    return found


def at_anchors(prints: DataFrame, distance: int, segments: int = 3) -> DataFrame:
    """Each fingerprint at every anchor in reach: the row's columns with ``segment``, ``anchor`` and ``home``.

    ``home`` marks the one nearest anchor.
    """
    placed = []
    for k in range(segments):
        first, width = BITS * k // segments, BITS * (k + 1) // segments - BITS * k // segments
        value = F.shiftrightunsigned("fp", first).bitwiseAND(F.lit((1 << width) - 1))
        checks, syndrome = parity_checks(width), F.lit(1)
        for check in range(checks):
            mask = sum(1 << i for i in range(width) if (1 + i % (2**checks - 1)) >> check & 1)
            syndrome = syndrome + F.bit_count(value.bitwiseAND(F.lit(mask))) % 2 * (1 << check)
        rows = (", ".join(f"{flip}L" for flip in flips) for flips in anchor_offsets(width, 1 + distance // segments))
        table = F.expr(f"array({', '.join(f'array({row})' for row in rows)})")
        offsets = F.element_at(table, syndrome.cast("int"))
        placed.append(prints.select("*", F.lit(k).alias("segment"), value.alias("_value"), F.posexplode(offsets).alias("_nth", "_flip")))
    copies = reduce(DataFrame.unionByName, placed)
    return copies.withColumn("anchor", F.col("_value").bitwiseXOR(F.col("_flip"))).withColumn("home", F.col("_nth") == 0).drop("_value", "_nth", "_flip")


def linked_fingerprints(prints: DataFrame, distance: int = 4, segments: int | None = None) -> DataFrame:
    """The least fingerprint linked to each distinct ``fp`` over steps of at most ``distance`` bits, as (``fp``, ``root``).

    Large groups of near copies would give a square number of links.  They are
    joined first by comparing each fingerprint only with one leader per anchor;
    after that, only pairs in different groups are compared further.  The number of
    ``segments`` (2 or 3) changes the cost and not the links; by default it follows
    the number of fingerprints.
    """
    segments = segments or (3 if prints.count() < CROWDED else 2)
    close = F.bit_count(F.col("a.fp").bitwiseXOR(F.col("b.fp"))) <= distance
    here = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("segment", "anchor")]
    placed = at_anchors(prints, distance, segments)
    leaders = placed.groupBy("segment", "anchor").agg(F.min("fp").alias("fp"))
    first = placed.alias("a").join(leaders.alias("b"), [*here, F.col("a.fp") != F.col("b.fp"), close])
    grouped = component_roots(first.select(F.col("a.fp").alias("u"), F.col("b.fp").alias("v")))
    known = prints.join(grouped.withColumnRenamed("node", "fp"), "fp", "left").select("fp", F.coalesce("root", "fp").alias("root")).checkpoint()
    placed = at_anchors(known, distance, segments)
    rest = placed.where("home").alias("a").join(placed.alias("b"), [*here, F.col("a.root") != F.col("b.root"), close])
    merged = component_roots(rest.select(F.col("a.root").alias("u"), F.col("b.root").alias("v")).distinct())
    merged = merged.select(F.col("node").alias("root"), F.col("root").alias("top"))
    return join_uneven(known, merged, "root").select("fp", F.coalesce("top", "root").alias("root"))


def _grouped(docs: DataFrame, shingle: int, distance: int) -> tuple[DataFrame, DataFrame]:
    """``doc_id`` and ``fp`` of every document, and ``root`` and ``component_id`` of every ``fp``."""
    if not 0 <= distance <= FARTHEST:
        raise ValueError(f"the codes cover a distance of 0 to {FARTHEST} bits")
    checkpoint_root(docs.sparkSession)
    prints = fingerprints(documents_of(docs), shingle).checkpoint()
    own = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")).checkpoint()
    labelled = own.join(linked_fingerprints(own.select("fp"), distance), "fp").checkpoint()
    tops = labelled.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints, join_uneven(labelled, tops, "root").select("fp", "root", "component_id")


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """``doc_id``, ``fp`` and ``component_id`` of every document.

    ``component_id`` is the smallest id among the documents reachable over
    fingerprints that differ in at most ``distance`` bits.  Copies share a
    fingerprint and are compared once.  Texts that are null, empty or blank have
    fingerprint 0 and are linked like any other.  Rows with a null id take part;
    a component without any id gets a null ``component_id``.  Repeated rows are
    returned as often as they occur.
    """
    prints, components = _grouped(docs, shingle, distance)
    return prints.join(components, "fp").select("doc_id", "fp", "component_id")


def one_per_group(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """One document of each group of near duplicates, with the columns of ``docs``.

    The one with the smallest id stays.  Where several rows of a group share
    that id, or a group has no id at all, one of these rows stays.
    """
    prints, components = _grouped(docs, shingle, distance)
    components = components.checkpoint()
    # All rows of an id count, as those of other groups would be kept along with the first of its own.
    stays = F.max(F.col("doc_id").eqNullSafe(F.col("component_id")))
    counted = prints.join(components, "fp").groupBy(F.col("doc_id").alias("_kept_id")).agg(F.count("*").alias("_rows"), stays.alias("_stays")).checkpoint()
    # Most ids stand for one row that stays: their texts are neither moved nor looked at again.
    untouched, rest = split_by_keys(docs, F.col("doc_id"), counted.where("_rows > 1 or not _stays").select("_kept_id"))
    same, counted = rest["doc_id"].eqNullSafe(F.col("_kept_id")), counted.where("_stays")
    single = rest.join(counted.where("_rows = 1"), same, "left_semi")
    # Few rows share an id: these are fingerprinted again to keep one for each group.
    shared = rest.join(counted.where("_rows > 1"), same, "left_semi").withColumn("_text", F.col("text"))
    shared = with_text_columns(shared, "_text", lambda: lambda texts: {"_fp": [fingerprint(t, shingle) for t in texts]}, {"_fp": "bigint"})
    own = components.select(F.col("fp").alias("_fp"), F.col("root").alias("_root"), F.col("component_id").alias("_component"))
    shared = shared.join(own, "_fp").where(F.col("doc_id").eqNullSafe(F.col("_component"))).dropDuplicates(["_root"])
    return untouched.unionByName(single).unionByName(shared.select(*docs.columns))


def group_report(docs: DataFrame) -> DataFrame:
    """Fingerprint, as hexadecimal digits, and group of every document."""
    found = near_duplicates(docs)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
