"""Language identification by the nearest of several centroids per language.

A text becomes a vector of hashed character trigrams, weighted by TF-IDF and
scaled to unit length.  Each language keeps a few cluster centroids of its
labelled texts; the language of the most similar centroid (cosine) wins, and a
text that is farther from it than labelled texts of its length ever are is
rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gavel.llm.batches import documents_of, with_text_columns

DIMENSIONS = 8192
UNDETERMINED = "und"
_LETTER = regex.compile(r"\p{L}")
_BLOCK = 1_000_000  # characters counted at once, which bounds the memory of a very long text
_ROWS = 512  # texts compared with the centroids at once
ODDEST = 0.01  # of the labelled texts, such as mislabelled junk, whose similarity says nothing about their language
_BANDS = 32  # length bands (powers of two) of the rejection distance


@dataclass(frozen=True)
class LanguageModel:
    """Inverse document frequencies, unit centroids with their languages, and the least similarity by length band."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    floors: np.ndarray


def trigram_counts(text: str) -> np.ndarray:
    """Counts of hashed character trigrams; case is folded and everything in ASCII but letters counts as a space."""
    total = np.zeros(DIMENSIONS, np.float32)
    folded = f" {text.lower()} "
    for at in range(0, len(folded) - 2, _BLOCK):
        code = np.frombuffer(folded[at : at + _BLOCK + 2].encode("utf-32-le", "surrogatepass"), np.uint32)
        code = np.where((code < 97) | ((code > 122) & (code < 128)), np.uint32(32), code)
        mixed = (code[:-2] * np.uint32(0x9E3779B1)) ^ (code[1:-1] * np.uint32(0x85EBCA77)) ^ (code[2:] * np.uint32(0xC2B2AE3D))
        mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
        counts = np.bincount(mixed >> np.uint32(19), minlength=DIMENSIONS)
        total += counts
    return total


def _unit(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    weighted = np.sqrt(counts) * idf
    return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-9)


def _band(chars: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(np.maximum(chars, 1)).astype(int), _BANDS - 1)


def _cluster(vectors: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """Spherical k-means, started from the mean and the vectors farthest from the centroids so far."""
    centroids = vectors.mean(axis=0, keepdims=True)
    while len(centroids) < min(k, len(vectors)):
        centroids = np.vstack([centroids, vectors[(vectors @ centroids.T).max(axis=1).argmin()]])
    for _ in range(rounds):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        centroids = np.vstack([vectors[nearest == c].mean(axis=0) if (nearest == c).any() else centroids[c] for c in range(len(centroids))])
        centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-9)
    return centroids


def _document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """In how many texts each trigram bucket occurs, over all of them; summed per task before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, n = np.zeros(DIMENSIONS, np.int64), 0
        for batch in batches:
            for text in batch.column("text").to_pylist():
                seen += trigram_counts(text) > 0
                n += 1
        ids = np.append(np.nonzero(seen)[0], DIMENSIONS)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(np.append(seen, n)[ids])], ["bucket", "n"])

    rows = texts.mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    found = np.zeros(DIMENSIONS + 1, np.int64)
    found[rows["bucket"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    return found[:-1], int(found[-1])


def fit_languages(
    docs: DataFrame, learn: Column | None = None, per_language: int = 600, clusters: int = 3, slack: float = 0.7
) -> LanguageModel | None:
    """Learn from the documents with a text and a ``lang``, or only from those where ``learn`` holds.

    Document frequencies cover all of these documents.  The centroids are
    clustered from a hashed sample of about ``per_language`` texts of each
    language, which bounds the work of one task.  ``slack`` scales the similarity
    that nearly all texts of a length band have to the one below which texts are
    rejected.
    Returns None if nothing is labelled.
    """
    usable = F.col("text").isNotNull() & F.col("lang").isNotNull()
    labelled = docs.where(usable if learn is None else usable & learn).select("text", "lang", F.xxhash64("text", "doc_id").alias("pick"))
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return None
    seen, total = _document_frequencies(labelled.select("text"))
    idf = (np.log((1 + total) / (1 + seen)) + 0.1).astype(np.float32)
    steps = 1_000_000
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(steps, -(-steps * per_language // n)))])
    sample = labelled.where(F.pmod("pick", F.lit(steps)) < share[F.col("lang")])

    def centroids(rows: pd.DataFrame) -> pd.DataFrame:
        counts = np.stack([trigram_counts(t) for t in rows["text"]])
        vectors = _unit(counts, idf)
        found = _cluster(vectors, clusters)
        near, band = (vectors @ found.T).max(axis=1), _band(counts.sum(axis=1))
        floors = [float(np.quantile(near[band == b], ODDEST)) if (band == b).any() else None for b in range(_BANDS)]
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "centroid": [c.tolist() for c in found], "floors": [floors] * len(found)})

    rows = sample.select("lang", "text").groupBy("lang").applyInPandas(centroids, "lang string, centroid array<float>, floors array<double>").collect()
    if not rows:
        return None
    rows.sort(key=lambda r: (r["lang"], r["centroid"]))
    least = np.array([[np.inf if f is None else f for f in r["floors"]] for r in rows]).min(axis=0)
    # A longer text is nearer to its centroid, so a band never asks for more than any longer band;
    # shorter texts than any labelled one are not rejected.
    floors = np.minimum.accumulate(least[::-1])[::-1] * slack
    floors[: int(np.argmax(np.isfinite(least)))] = 0
    floors[~np.isfinite(floors)] = floors[np.isfinite(floors)].max()
    return LanguageModel(idf, np.array([r["centroid"] for r in rows], np.float32), [r["lang"] for r in rows], floors)


def _identifier(model: LanguageModel | None):
    def identify(texts: list[str]) -> dict[str, list]:
        langs, scores, rejected = [UNDETERMINED] * len(texts), [0.0] * len(texts), [True] * len(texts)
        known = [i for i, t in enumerate(texts) if t and _LETTER.search(t)]
        for at in range(0, len(known), _ROWS):
            rows = known[at : at + _ROWS]
            if model is None:
                for i in rows:
                    rejected[i] = False
                continue
            counts = np.stack([trigram_counts(texts[i]) for i in rows])
            near = _unit(counts, model.idf) @ model.centroids.T
            best = near.argmax(axis=1)
            for i, c, score, floor in zip(rows, best, near.max(axis=1), model.floors[_band(counts.sum(axis=1))], strict=True):
                langs[i], scores[i], rejected[i] = model.languages[c], float(min(max(score, 0), 1)), bool(score < floor)
        return {"lang_pred": langs, "score": scores, "rejected": rejected}

    return identify


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``lang_pred``, ``score`` (cosine, 0 to 1) and ``rejected`` for each document, in place of its text.

    Texts that are null, empty or without a letter get ``und``, score 0 and are
    rejected.  Without a model every other text gets ``und`` and is not rejected.
    Repeated rows are judged alike; an empty table gives an empty result.
    """
    return with_text_columns(docs, "text", lambda: _identifier(model), {"lang_pred": "string", "score": "double", "rejected": "boolean"})


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """A third of the documents, by a checksum of their id, kept out of training to measure accuracy."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id) % 3 == 1, F.lit(False))


def language_report(docs: DataFrame) -> DataFrame:
    """Predicted language of every document, learned from the labelled two thirds."""
    model = fit_languages(docs, ~held_out())
    return identify_languages(documents_of(docs).withColumn("held_out", held_out()), model)


def in_known_language(docs: DataFrame) -> DataFrame:
    """The documents that are not rejected, with all of their columns."""
    model = fit_languages(docs, ~held_out())

    def make():
        identify = _identifier(model)
        return lambda texts: {"_rejected": identify(texts)["rejected"]}

    return with_text_columns(docs.withColumn("_judged", F.col("text")), "_judged", make, {"_rejected": "boolean"}).where("not _rejected").drop("_rejected")
