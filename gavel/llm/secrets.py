"""Secret scans with a trigram index in front of the regular expressions.

Each rule's pattern is turned into a Boolean query over trigrams that any match
must contain.  Every batch of texts gets an inverted index of the queried
trigrams; the postings are intersected, and only the remaining texts are searched
with the pattern.  A rule without a mandatory trigram is searched in every text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from re import _parser as pattern_parser

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gavel.llm.batches import SPANS, documents_of, with_text_columns

PLACEHOLDER = "[secret]"


@dataclass(frozen=True)
class SecretRule:
    """A named pattern; matches whose ``group`` is shorter than ``least`` characters are dropped."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0


# Credential assignments, access keys and long hexadecimal strings.
BASE_RULES = (
    SecretRule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    SecretRule("access", r"AKIA[A-Z0-9]+", 20),
    SecretRule("hex", r"[0-9a-f]+", 24),
)
# Formats that their issuers publish so that scanners can find them.
FORMAT_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("code_host_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("signed_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)
RULES = BASE_RULES + FORMAT_RULES

_MOST_STRINGS = 64  # alternatives spelled out before a query is cut into separate parts
_STEP = 1_000_000  # bytes indexed at once

# A query is a list of clauses that must all hold; a clause is a list of
# alternatives, each a set of trigrams that occur together.
Query = list[list[frozenset[str]]]


def _strings(items: list) -> list[str] | None:
    """Every string that a parsed sequence can match, lower-cased, or None if there are too many."""
    found = [""]
    for op, value in items:
        name = str(op)
        if name == "LITERAL":
            more = [chr(value).lower()]
        elif name == "SUBPATTERN":
            more = _strings(value[3])
        elif name == "BRANCH":
            options = [_strings(option) for option in value[1]]
            more = None if None in options else [s for option in options for s in option]
        elif name == "IN" and all(str(kind) == "LITERAL" for kind, _ in value):
            more = [chr(code).lower() for _, code in value]
        elif name == "MAX_REPEAT" and value[1] <= 2:
            once = _strings(value[2])
            more = None if once is None else [s * n for n in range(value[0], value[1] + 1) for s in once]
        else:
            more = None
        if more is None or len(found) * len(more) > _MOST_STRINGS:
            return None
        found = sorted({a + b for a in found for b in more})
    return found


def _trigrams(text: str) -> frozenset[str]:
    return frozenset(text[i : i + 3] for i in range(len(text) - 2))


def _clauses(items: list) -> Query:
    """Clauses for the longest runs of a sequence whose strings can be spelled out, and for what lies between."""
    clauses, run = [], []
    for item in [*items, None]:
        if item is not None and _strings([*run, item]) is not None:
            run.append(item)
            continue
        if run:
            options = [_trigrams(s) for s in _strings(run)]
            clauses += [options] if all(options) else []
        run = []
        if item is None:
            break
        name, value = str(item[0]), item[1]
        if _strings([item]) is not None:
            run = [item]
        elif name == "SUBPATTERN":
            clauses += _clauses(value[3])
        elif name == "MAX_REPEAT" and value[0] > 0:
            clauses += _clauses(value[2])
    return clauses


def trigram_query(pattern: str) -> Query:
    """Trigrams of the lower-cased text without which ``pattern`` cannot match; empty if there are none."""
    return _clauses(list(pattern_parser.parse(pattern, re.ASCII)))


class TrigramIndex:
    """Postings of chosen trigrams over one batch of texts."""

    def __init__(self, trigrams: list[str]):
        codes = np.array([int.from_bytes(t.encode(), "big") for t in trigrams], np.int64)
        self.trigrams = trigrams
        self.slots = np.zeros(1 << 24, np.uint16)
        self.slots[codes] = np.arange(1, len(trigrams) + 1)

    def postings(self, texts: list[bytes]) -> dict[str, np.ndarray]:
        """The sorted numbers of the texts that hold each trigram; only trigrams that occur are present."""
        ends = np.cumsum([len(t) + 1 for t in texts])
        joined = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
        pairs = []
        for at in range(0, len(joined), _STEP):
            part = joined[at : at + _STEP + 2].astype(np.uint32)
            slot = self.slots[(part[:-2] << 16) | (part[1:-1] << 8) | part[2:]]
            where = np.flatnonzero(slot)
            pairs.append(np.unique(slot[where].astype(np.int64) * len(texts) + np.searchsorted(ends, where + at, "right")))
        slot, text = np.divmod(np.unique(np.concatenate(pairs)), len(texts)) if pairs else (np.empty(0, int),) * 2
        cuts = np.flatnonzero(np.diff(slot)) + 1
        return {self.trigrams[s[0] - 1]: t for s, t in zip(np.split(slot, cuts), np.split(text, cuts), strict=True) if len(s)}


def _candidates(query: Query, postings: dict[str, np.ndarray], n: int) -> np.ndarray:
    nothing, left = np.empty(0, np.int64), np.arange(n)
    for clause in query:
        options = [reduce(np.intersect1d, [postings.get(t, nothing) for t in sorted(option)]) for option in clause]
        left = np.intersect1d(left, np.unique(np.concatenate(options)))
    return left


def _scanner(rules: tuple[SecretRule, ...]):
    compiled = [(rule, re.compile(rule.pattern, re.ASCII), trigram_query(rule.pattern)) for rule in rules]
    index = TrigramIndex(sorted({t for _, _, query in compiled for clause in query for option in clause for t in option}))

    def scan(texts: list[str]) -> list[list[dict]]:
        found: list[list[tuple]] = [[] for _ in texts]
        postings = index.postings([(t or "").encode("utf-8", "surrogatepass").lower() for t in texts])
        for order, (rule, pattern, query) in enumerate(compiled):
            for i in _candidates(query, postings, len(texts)):
                for match in pattern.finditer(texts[i] or ""):
                    if match.end(rule.group) - match.start(rule.group) >= rule.least:
                        found[i].append((match.start(), order, match.end(), rule.kind))
        return [[{"kind": kind, "start": start, "end": end} for start, _, end, kind in sorted(spans)] for spans in found]

    return scan


def find_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """``spans`` (kind, start, end; code points, end exclusive) of each document, in place of its text.

    Matches of one rule do not overlap; those of different rules may.  Spans are
    ordered by start, then by the order of the rules.  Null and empty texts have
    none; repeated rows are scanned alike.
    """

    def make():
        scan = _scanner(rules)
        return lambda texts: {"spans": scan(texts)}

    return with_text_columns(docs, "text", make, {"spans": SPANS})


def redact_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """The documents with every secret replaced by a placeholder; overlapping spans become one.

    All rows and columns stay; ``n_chars``, where there is one, counts the new text.
    """

    def make():
        scan = _scanner(rules)

        def clean(texts: list[str]) -> dict[str, list]:
            out = []
            for text, spans in zip(texts, scan(texts), strict=True):
                parts, at = [], 0
                for span in spans:
                    if span["end"] <= at:
                        continue
                    if span["start"] >= at:
                        parts += [text[at : span["start"]], PLACEHOLDER]
                    at = span["end"]
                out.append("".join([*parts, text[at:]]) if parts else text)
            return {"text": out}

        return clean

    cleaned = with_text_columns(docs, "text", make, {"text": "string"})
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(*docs.columns)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """Counts of the base kinds, a checksum of their spans, and all spans of every document."""
    base = F.filter("spans", lambda s: s["kind"].isin([r.kind for r in BASE_RULES]))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, r.kind))).cast("bigint").alias(f"n_{r.kind}") for r in BASE_RULES]
    return find_secrets(documents_of(docs)).select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
