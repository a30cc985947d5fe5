"""Training documents that contain benchmark items.

The benchmark gets an inverted index with BM25 weights, cut into blocks of items
with their largest weight per word.  Every passage of every document is a query.
A block is scored only if the largest weights of the passage's words there can
reach the threshold, so most passages are left after one sum.  What is retrieved is
verified by the overlap of word shingles and of the question's and answer's words.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.llm.batches import HITS, documents_of, with_text_columns
from gavel.llm.skew import split_by_keys
from gavel.session import work_path

ITEMS_PER_INDEX = 20_000  # shipped to every task; a larger benchmark is searched in several parts
BLOCK = 32  # items of one block
K1, B = 1.2, 0.75
LEAST_SCORE = 0.5  # of the score that an item has with itself
SHINGLE = 5
LEAST_OVERLAP = 0.8  # of the item's shingles
LEAST_PART = 0.6  # of the words of question and of answer
_WORD = re.compile(r"\w+")


def words_of(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def shingles(words: list[str], size: int = SHINGLE) -> set[tuple[str, ...]]:
    """Runs of ``size`` words; all words as one run if there are fewer."""
    size = min(size, len(words))
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if size else set()


def question_and_answer(text: str) -> tuple[str, str]:
    """The last line is the answer, or the last sentence of a single line; a single sentence is all question."""
    question, _, answer = text.strip().rpartition("\n")
    if not words_of(question) or not words_of(answer):
        question, _, answer = re.sub(r"\s+", " ", text).strip().rpartition(". ")
    return (question, answer) if words_of(question) and words_of(answer) else (text, "")


def _share(part: set, whole: set) -> float:
    return len(part & whole) / len(part) if part else 1.0


class ItemIndex:
    """BM25 postings of benchmark items by word, in blocks with their largest weight."""

    def __init__(self, items: list[tuple[int, str]]):
        self.ids = [i for i, _ in items]
        self.parts = [tuple(set(words_of(p)) for p in question_and_answer(t)) for _, t in items]
        words = [words_of(t) for _, t in items]
        self.shingles = [shingles(w) for w in words]
        self.runs = [min(SHINGLE, len(w)) for w in words]  # words of each item's shingles
        self.stride = max(32, max(map(len, words), default=0))
        counts = [Counter(w) for w in words]
        held = Counter(t for c in counts for t in c)
        idf = {t: math.log(1 + (len(items) - n + 0.5) / (n + 0.5)) for t, n in held.items()}
        mean = sum(map(len, words)) / max(len(words), 1)
        self.terms = {t: i for i, t in enumerate(held)}
        rows = []
        for item, (count, length) in enumerate(zip(counts, map(len, words), strict=True)):
            weight = {t: idf[t] * n * (K1 + 1) / (n + K1 * (1 - B + B * length / mean)) for t, n in count.items()}
            own = sum(weight.values())
            rows += [(self.terms[t], item, w / own) for t, w in weight.items()]
        rows.sort()
        term = np.array([r[0] for r in rows], np.int64)
        self.item = np.array([r[1] for r in rows], np.int64)
        self.weight = np.array([r[2] for r in rows])
        # Blocks of postings: term, first posting and largest weight; and each term's first block.
        key = term * (len(items) // BLOCK + 1) + self.item // BLOCK
        self.posting = np.append(np.flatnonzero(np.diff(key, prepend=-1)), len(key))
        starts = self.posting[:-1]
        self.largest = np.maximum.reduceat(self.weight, starts) if len(starts) else np.empty(0)
        self.block = self.item[starts] // BLOCK
        self.first = np.searchsorted(term[starts], np.arange(len(held) + 1))
        self.bound = np.maximum.reduceat(self.largest, self.first[:-1]) if len(starts) else np.empty(0)

    @staticmethod
    def _spread(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All numbers from ``first`` to before ``last`` of each row, and the row of each."""
        sizes = last - first
        row = np.repeat(np.arange(len(first)), sizes)
        return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + first[row], row

    def retrieve(self, passage: np.ndarray, term: np.ndarray, least: float) -> list[tuple[int, int, float]]:
        """All (passage, item, score) with at least this score, given the distinct words of the passages."""
        if not len(passage):
            return []
        hopeful = np.bincount(passage, self.bound[term])[passage] >= least
        passage, term = passage[hopeful], term[hopeful]
        at, row = self._spread(self.first[term], self.first[term + 1])
        n = len(self.ids) // BLOCK + 1
        cell, back = np.unique(passage[row] * n + self.block[at], return_inverse=True)
        live = np.bincount(back, self.largest[at], len(cell))[back] >= least if len(cell) else np.empty(0, bool)
        owner = passage[row][live]
        posting, row = self._spread(self.posting[at[live]], self.posting[at[live] + 1])
        pair, back = np.unique(owner[row] * len(self.ids) + self.item[posting], return_inverse=True)
        score = np.bincount(back, self.weight[posting], len(pair))
        return [(int(p) // len(self.ids), int(p) % len(self.ids), float(s)) for p, s in zip(pair[score >= least], score[score >= least], strict=True)]

    def search(self, texts: list[str]) -> list[list[dict]]:
        """For each text the items that it contains, each with its best passage.

        Passages are twice as long as the longest item and overlap by half, so
        each item that occurs lies within one of them.
        """
        words = [words_of(t or "") for t in texts]
        get = self.terms.get
        known = np.array([get(w, -1) for ws in words for w in ws], np.int64)
        sizes = np.array([len(w) for w in words], np.int64)
        begins = np.cumsum(sizes) - sizes
        spans = sizes // self.stride + 1
        first = np.cumsum(spans) - spans
        at = np.flatnonzero(known >= 0)
        text = np.searchsorted(begins, at, "right") - 1
        inner = (at - begins[text]) // self.stride
        passage = first[text] + inner
        earlier = inner > 0
        keys = np.unique(np.concatenate([passage, passage[earlier] - 1]) * len(self.terms) + np.concatenate([known[at], known[at][earlier]]))
        found: list[dict[int, dict]] = [{} for _ in texts]
        seen: dict[int, tuple[list, set, dict[int, set]]] = {}
        for p, item, score in self.retrieve(keys // len(self.terms), keys % len(self.terms), LEAST_SCORE):
            i = int(np.searchsorted(first, p, "right") - 1)
            begin = (p - int(first[i])) * self.stride
            if p not in seen:
                window = words[i][begin : begin + 2 * self.stride]
                seen = {p: (window, set(window), {})}
            window, vocabulary, cut = seen[p]
            size = self.runs[item]
            if size not in cut:
                cut[size] = shingles(window, size)
            overlap = _share(self.shingles[item], cut[size])
            question, answer = (_share(part, vocabulary) for part in self.parts[item])
            if overlap >= LEAST_OVERLAP and min(question, answer) >= LEAST_PART and score > found[i].get(item, {"score": 0})["score"]:
                found[i][item] = {"item_id": self.ids[item], "score": score, "overlap": overlap, "question": question, "answer": answer, "first_word": begin}
        return [[f[item] for item in sorted(f)] for f in found]


def _indexes(benchmark: DataFrame) -> Iterator[Broadcast]:
    """The benchmark in parts of bounded size, of which only one exists at a time: each is released when the next is asked for.

    Long items get parts of their own, since they need longer passages, and fewer of them fill a part.
    """
    items = benchmark.select("item_id", "text").where(F.col("text").rlike(r"\w")).distinct()
    length = F.greatest(F.ceil(F.log2(F.size(F.split("text", r"\s+")) / 64) / 3), F.lit(0)).alias("band")
    bands = {r["band"]: r["count"] for r in items.groupBy(length).count().collect()}
    for band, count in sorted(bands.items()):
        n = -(-count * 8**band // (ITEMS_PER_INDEX // 2))
        for part in range(n):
            own = items.where(length == band).where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == part)
            shared = benchmark.sparkSession.sparkContext.broadcast(ItemIndex([(r["item_id"], r["text"]) for r in own.sort("item_id", "text").collect()]))
            yield shared
            shared.destroy()


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and benchmark item that it contains.

    ``doc_id``, ``item_id``, ``score`` (1 for the item's own text), ``overlap`` of
    the item's five-word shingles (0.8 at least), ``question`` and ``answer`` (share
    of their words), and ``first_word`` of the passage.  Null and empty texts and
    items without a word match nothing; repeated documents each get their rows.
    An item of fewer than five words is found where all of its words follow each
    other, and an item with a null id is searched like any other.
    The documents are searched once for each part of the benchmark, and what is
    found is stored in the shared folder before the next part is built.
    """
    spark, path, schema = docs.sparkSession, work_path(docs.sparkSession, "leaks", fresh=True), None
    for shared in _indexes(benchmark):
        hits = with_text_columns(docs, "text", lambda shared=shared: lambda texts: {"hits": shared.value.search(texts)}, {"hits": HITS})
        hits = hits.select("doc_id", F.inline("hits"))
        hits.write.mode("append").parquet(path)
        schema = hits.schema
    if schema is None:
        return spark.createDataFrame([], "doc_id bigint, item_id bigint, score double, overlap double, question double, answer double, first_word bigint")
    return spark.read.schema(schema).parquet(path)


def without_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item, with all of their columns.

    Items of fewer than five words and items with a null id count, too.
    Documents are told apart by their text, so rows with null or repeated ids are
    judged on their own.  Checksums of the texts to drop are stored in the shared
    folder, one part of the benchmark after the other.
    """
    spark, path, checksum = docs.sparkSession, work_path(docs.sparkSession, "leaks", fresh=True), F.sha2(docs["text"], 256)
    searched = False
    for shared in _indexes(benchmark):
        marked = with_text_columns(
            docs.select(checksum.alias("leak"), "text"),
            "text",
            lambda shared=shared: lambda texts: {"leaks": [bool(h) for h in shared.value.search(texts)]},
            {"leaks": "boolean"},
        )
        marked.where("leaks").select("leak").write.mode("append").parquet(path)
        searched = True
    if not searched:
        return docs
    leaks = spark.read.schema("leak string").parquet(path)
    clean, rest = split_by_keys(docs, checksum, leaks)
    return clean.unionByName(rest.join(leaks, F.sha2(rest["text"], 256) == leaks["leak"], "left_anti"))


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every training document that contains a benchmark item, with the item and how well it matches."""
    return find_contamination(documents_of(docs), benchmark)
