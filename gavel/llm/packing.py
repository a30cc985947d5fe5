"""Packing of tokenised documents into sequences of a fixed length.

A sequence holds whole numbers of tokens up to its capacity, so all documents of
one length are interchangeable, and a packing is fully described by the number of
documents of each length.  The plan is made on these counts, which stay as few as
the capacity however many documents there are; Spark tokenises the texts, numbers
the pieces within each length and looks up their places.
"""

from __future__ import annotations

import json
import os
import zlib
from bisect import bisect_left, insort
from typing import NamedTuple

import numpy as np
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.llm.batches import documents_of, with_text_columns
from gavel.operators.ranking import running_total
from gavel.session import checkpoint_root

CAPACITY = 2048
SEPARATOR = 0
TOKENIZER_FILE = "byte_bpe_50k.json"

# How the vocabulary's texts are cut before merging.
PRETOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Run(NamedTuple):
    """Places for ``count`` pieces of one length, from the piece numbered ``rank`` on: one in each sequence from ``sequence`` on."""

    length: int
    rank: int
    count: int
    sequence: int
    offset: int


class _Plan:
    def __init__(self, counts: dict[int, int]):
        self.left = {size: n for size, n in counts.items() if n > 0}
        self.sizes = sorted(self.left)
        self.used = dict.fromkeys(self.left, 0)
        self.sequences = 0
        self.runs: list[Run] = []

    def place(self, size: int, count: int, sequence: int, offset: int) -> None:
        self.runs.append(Run(size, self.used[size], count, sequence, offset))
        self.used[size] += count
        self.left[size] -= count
        if not self.left[size]:
            self.sizes.remove(size)

    def fix(self, first: int, second: int | None, count: int) -> None:
        """Close ``count`` sequences that hold one or two pieces."""
        self.place(first, count, self.sequences, 0)
        if second:
            self.place(second, count, self.sequences, first)
        self.sequences += count

    def fix_twins(self, size: int, count: int) -> None:
        """Close ``count`` sequences that hold two pieces of one length."""
        self.runs.append(Run(size, self.used[size], count, self.sequences, 0))
        self.used[size] += count
        self.left[size] -= count
        self.place(size, count, self.sequences, size)
        self.sequences += count


def _partners(plan: _Plan, size: int, room: int) -> list[int]:
    """Up to two smallest pieces besides one of ``size``, if both lie within ``room``."""
    found = []
    for other in plan.sizes:
        found += [other] * min(2, plan.left[other] - (other == size))
        if len(found) >= 2 or other > room:
            break
    return [s for s in found[:2] if s <= room]


def _reduce(plan: _Plan, capacity: int) -> None:
    """Fix the sets of a piece that dominate every other set with it (Martello and Toth).

    A piece that nothing fits with stands alone.  A partner that fills the
    sequence exactly can replace whatever else would stand there.  Where only one
    more piece fits at all, the largest one that does is best.
    """
    changed = True
    while changed:
        changed = False
        for size in reversed(list(plan.sizes)):
            while plan.left.get(size):
                room = capacity - size
                small = _partners(plan, size, room)
                if not small:
                    plan.fix(size, None, plan.left[size] if 2 * size > capacity else 1)
                    changed = True
                    continue
                at = bisect_left(plan.sizes, room + 1) - 1
                largest = plan.sizes[at]
                if largest == size and plan.left[size] == 1:
                    largest = plan.sizes[at - 1]
                if largest != room and len(small) == 2 and sum(small) <= room:
                    break
                count = plan.left[size] // 2 if largest == size else min(plan.left[size], plan.left[largest])
                # The smallest pieces decide whether a third one fits; they may be used up on the way.
                if largest != room and largest in small:
                    count = 1
                if largest == size:
                    plan.fix_twins(size, count)
                else:
                    plan.fix(size, largest, count)
                changed = True


def _best_fit(plan: _Plan, capacity: int) -> None:
    """Put the remaining pieces, longest first, into the fullest sequences that take them."""
    rooms: list[int] = []
    open_: dict[int, list[tuple[int, int]]] = {}

    def give_back(room: int, first: int, count: int) -> None:
        if room and count:
            if room not in open_:
                open_[room] = []
                insort(rooms, room)
            open_[room].append((first, count))

    while plan.sizes:
        size = plan.sizes[-1]
        at = bisect_left(rooms, size)
        left = plan.left[size]
        if at < len(rooms):
            room = rooms[at]
            first, count = open_[room].pop()
            if not open_[room]:
                del open_[room], rooms[at]
        else:
            room, first, count = capacity, plan.sequences, -(-left // (capacity // size))
            plan.sequences += count
        each = room // size
        full, rest = min(count, left // each), 0
        for copy in range(each if full else 0):
            plan.place(size, full, first, capacity - room + copy * size)
        if full < count and plan.left.get(size):
            rest = plan.left[size]
            for copy in range(rest):
                plan.place(size, 1, first + full, capacity - room + copy * size)
        give_back(room - each * size, first, full)
        if rest:
            give_back(room - rest * size, first + full, 1)
        give_back(room, first + full + bool(rest), count - full - bool(rest))


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> tuple[list[Run], int]:
    """Places for every piece, given how many there are of each length, and the number of sequences."""
    if counts and not 0 < min(counts) <= max(counts) <= capacity:
        raise ValueError("every piece must have between one token and the capacity")
    plan = _Plan(counts)
    _reduce(plan, capacity)
    _best_fit(plan, capacity)
    return plan.runs, plan.sequences


def _byte_letters() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    shifted = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(shifted)}


def read_vocabulary(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Token bytes with their ids, and special tokens, of a byte-level BPE file whose ids follow its merges."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    letters = _byte_letters()
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    return {bytes(letters[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}, special


def _encoder(vocabulary, capacity: int):
    ranks, special = vocabulary
    coding = tiktoken.Encoding("corpus", pat_str=PRETOKENS, mergeable_ranks=ranks, special_tokens=special)

    def encode(texts: list[str]) -> dict[str, list]:
        totals, sums = [], []
        for text in texts:
            ids = np.append(coding.encode_to_numpy(text or "", allowed_special="all"), SEPARATOR).astype("<u4")
            first = len(ids) % capacity or capacity
            cuts = [0, *range(first, len(ids) + 1, capacity)] if len(ids) > capacity else [0, len(ids)]
            totals.append(len(ids))
            sums.append([zlib.crc32(ids[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)])
        return {"total": totals, "sums": sums}

    return encode


def tokenised_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """The pieces of every document: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32``.

    A document longer than the capacity is cut from its end, so only its first piece may be shorter.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer_path))
    coded = with_text_columns(docs, "text", lambda: _encoder(shared.value, capacity), {"total": "bigint", "sums": "array<bigint>"})
    first = F.col("total") - (F.size("sums") - 1) * capacity
    pieces = coded.withColumn("_first", first).select("doc_id", "_first", F.posexplode("sums").alias("piece", "ids_crc32"))
    start = F.when(F.col("piece") == 0, 0).otherwise(F.col("_first") + (F.col("piece") - 1) * capacity)
    length = F.when(F.col("piece") == 0, F.col("_first")).otherwise(capacity)
    return pieces.select("doc_id", "piece", start.cast("bigint").alias("start"), length.cast("bigint").alias("length"), "ids_crc32")


def _runs_table(spark: SparkSession, runs: list[Run]) -> DataFrame:
    return spark.createDataFrame(runs or [Run(0, 0, 0, 0, 0)], "length bigint, _from bigint, _count bigint, _sequence bigint, _offset bigint")


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Put all documents, each followed by a separator, into few sequences of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset`` for every piece.  Null and empty texts are
    documents of the separator alone; repeated rows are packed as often as they
    occur; an empty table gives no sequences.  ``tokenizer_path`` defaults to the
    byte-level vocabulary in the folder that TOKENIZER_DIR names.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = tokenised_pieces(documents_of(docs), path, capacity).withColumn("_tie", F.monotonically_increasing_id()).checkpoint()
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    runs, _ = plan_sequences(counts, capacity)
    numbered = running_total(pieces.withColumn("_one", F.lit(1).cast("bigint")), ["length"], ["_tie"], "_one", "_rank")
    here = (F.col("_rank") > F.col("_from")) & (F.col("_rank") <= F.col("_from") + F.col("_count"))
    placed = numbered.join(F.broadcast(_runs_table(spark, runs)), "length").where(here)
    sequence = F.col("_sequence") + F.col("_rank") - 1 - F.col("_from")
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", sequence.alias("sequence_id"), F.col("_offset").alias("offset"))
