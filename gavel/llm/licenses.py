"""License notices in texts, exact and with small errors.

Text is reduced to lower-case words.  Base phrases are found as consecutive
words.  Short notices are found with a bounded number of character errors: a
notice cut into one piece more than the errors allowed keeps at least one piece
unchanged, so one search for all pieces gives every place to look at, and fuzzy
matching around it confirms the notice and its span.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.llm.batches import SPANS, documents_of, with_text_columns

BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# The sentences by which well-known licenses are usually declared, as words.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "released under the mit license": "mit",
    "licensed under the apache license version 2 0": "apache",
    "licensed under the gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "licensed under a creative commons attribution": "cc",
    "licensed under cc by": "cc",
}
CHARS_PER_ERROR = 12

_WORD = bytes(b in range(0x30, 0x3A) or b in range(0x61, 0x7B) or b > 0x7F for b in range(256))
_IS_WORD = np.frombuffer(_WORD, np.uint8)
_TO_SPACE = bytes(b if _WORD[b] else 0x20 for b in range(256))


def errors_allowed(notice: str) -> int:
    """One wrong, missing or extra character for every twelve of the notice."""
    return len(notice) // CHARS_PER_ERROR


def seeds(notice: str) -> list[tuple[int, str]]:
    """The pieces, with their places, of which at least one survives the errors allowed."""
    cuts = np.linspace(0, len(notice), errors_allowed(notice) + 2).astype(int).tolist()
    return [(a, notice[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]


def _searcher(phrases: dict[str, str], notices: dict[str, str]):
    automaton, pieces = ahocorasick.Automaton(), {}
    for phrase in phrases:
        pieces.setdefault(f" {phrase} ", []).append((None, phrase))
    for notice in notices:
        for at, piece in seeds(notice):
            pieces.setdefault(piece, []).append((at, notice))
    for piece, owners in pieces.items():
        automaton.add_word(piece, (len(piece), owners))
    automaton.make_automaton()
    patterns = {n: regex.compile(rf"(?b)(?<![^ ])(?:{regex.escape(n, literal_spaces=True)}){{e<={errors_allowed(n)}}}(?![^ ])") for n in notices}

    def confirmed(words: str, notice: str, starts: set[int]) -> list[tuple[int, int, int]]:
        found, done, slack = [], -1, errors_allowed(notice)
        for start in sorted(starts):
            if start >= done:
                match = patterns[notice].search(words, max(0, start - slack - 1), start + len(notice) + 2 * slack + 2)
                if match:
                    done = match.end()
                    found.append((match.start() + match[0].startswith(" "), done - match[0].endswith(" "), sum(match.fuzzy_counts)))
        return found

    def search(text: str | None) -> dict:
        raw = (text or "").encode("utf-8", "surrogatepass").lower()
        units = np.frombuffer(raw, np.uint8)
        turns = np.diff(_IS_WORD[units].astype(np.int8), prepend=0, append=0)
        begins, ends = np.flatnonzero(turns == 1), np.flatnonzero(turns == -1)
        # Decoded byte by byte, so that no place shifts; word k follows space k + 1.
        joined = b" ".join([b"", *raw.translate(_TO_SPACE).split(), b""])
        spaces, words = np.flatnonzero(np.frombuffer(joined, np.uint8) == 0x20), joined.decode("latin-1")
        base, base_labels, places, spans, best = [], set(), {}, [], 0.0
        for last, (size, owners) in automaton.iter(words):
            start = last - size + 1
            for at, owner in owners:
                if at is None:
                    base.append(start)
                    base_labels.add(phrases[owner])
                else:
                    places.setdefault(owner, set()).add(max(0, start - at))
        base = np.searchsorted(spaces, base).tolist()
        if places:
            points = np.concatenate([[0], np.cumsum(units & 0xC0 != 0x80)])  # characters before each byte
        for notice, starts in places.items():
            for start, end, errors in confirmed(words, notice, starts):
                first, last = np.searchsorted(spaces, [start, end]) - 1
                spans.append({"kind": notices[notice], "start": int(points[begins[first]]), "end": int(points[ends[last]])})
                best = max(best, 1 - errors / len(notice))
        return {
            "n_words": len(begins),
            "n_base": len(base),
            "first_word": min(base, default=None),
            "last_word": max(base, default=None),
            "base_labels": sorted(base_labels),
            "labels": sorted(base_labels | {s["kind"] for s in spans}),
            "spans": sorted(spans, key=lambda s: (s["start"], s["end"], s["kind"])),
            "score": 1.0 if base else best,
        }

    return search


COLUMNS = {
    "n_words": "bigint",
    "n_base": "bigint",
    "first_word": "bigint",
    "last_word": "bigint",
    "base_labels": "array<string>",
    "labels": "array<string>",
    "spans": SPANS,
    "score": "double",
}


def find_licenses(docs: DataFrame, phrases: dict[str, str] = BASE_PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """What each document declares, in place of its text.

    ``n_words``; ``n_base``, ``first_word`` and ``last_word`` of the base phrases
    (words counted from 0, null without a phrase); ``base_labels``; ``spans`` of
    fuzzy notices (code points, end exclusive); all ``labels``; and ``score``, the
    share of unchanged characters of the best match.  Null, empty and wordless
    texts have no words, no labels and score 0; repeated rows are judged alike.
    """

    def make():
        search = _searcher(phrases, notices)

        def work(texts: list[str]) -> dict[str, list]:
            rows = [search(t) for t in texts]
            return {name: [row[name] for row in rows] for name in COLUMNS}

        return work

    return with_text_columns(docs, "text", make, COLUMNS)


def license_report(docs: DataFrame) -> DataFrame:
    """The license findings of every document, with the labels as comma-joined lists."""
    found = find_licenses(documents_of(docs))
    lists = {c: F.array_join(c, ",") for c in ("base_labels", "labels")}
    return found.withColumns(lists).select("doc_id", *COLUMNS)
