"""URL filter: host rules first, then a character language-model ratio.

URLs that a rule allows and URLs that a rule blocks each train a variable-order
Markov model over characters.  A URL without a rule is judged by the difference
of its log-likelihoods under the two models, divided by its length, against a
threshold calibrated on labelled URLs that were kept out of training.

Both models are one table of exact n-gram counts, which grows with the URLs and is
never gathered in one place: probabilities are joined on from the shorter n-grams
to the longer ones, and the URLs are joined with the longest.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gavel.llm.batches import with_text_columns
from gavel.session import checkpoint_root

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ALLOW, BLOCK = "allow", "block"

# Host and path prefix, with the verdict for the host and all of its subdomains.
HOST_RULES = {"net/": BLOCK, "example.net/en/": ALLOW, "example.com/de/": BLOCK, "org/fr/": ALLOW}

LONGEST = 6  # characters of an n-gram: the one predicted, after a context of up to five
SMOOTHING = 2.0  # weight of the shorter context against the counts of the longer one
CHAR_BITS = 7  # an n-gram is one number, with its last character in the lowest bits
START, END = 2, 3  # control characters that stand for both ends of a URL
_STARTS = sum(START << CHAR_BITS * i for i in range(LONGEST))
_BINS = 200  # of the calibration histogram, per unit of log-likelihood difference


def url_parts(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path; both empty for a null url or one without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url)))
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), UPPER, LOWER)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def host_rule(host: Column, path: Column, rules: dict[str, str] = HOST_RULES) -> Column:
    """The longest rule that fits the host or a domain above it and the start of the path; null if none does."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        domain, slash, prefix = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + prefix)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def url_grams(urls: list[str | None]) -> list[np.ndarray]:
    """The n-gram that ends at each character of each URL, and first the one of the start alone.

    A-Z are lower-cased, digits count as one character, and so do all bytes
    outside ASCII.  Null and empty URLs have none.
    """
    raw = [(u or "").encode("utf-8", "surrogatepass").lower() for u in urls]
    code = np.frombuffer(b"".join(bytes([START]) * LONGEST + r + bytes([END]) for r in raw), np.uint8).astype(np.int64)
    code = np.where((code >= 48) & (code <= 57), 48, np.minimum(code, (1 << CHAR_BITS) - 1))
    grams = sum(np.roll(code, i) << CHAR_BITS * i for i in range(LONGEST))
    ends = np.cumsum([len(r) + LONGEST + 1 for r in raw])
    return [grams[end - len(r) - 2 : end] if r else grams[:0] for r, end in zip(raw, ends, strict=True)]


def _last(gram: str, size: int) -> Column:
    return F.col(gram).bitwiseAND(F.lit((1 << CHAR_BITS * size) - 1))


def gram_ratios(counts: DataFrame) -> DataFrame:
    """``ratio`` for every ``gram``: the logarithm of how much likelier its last character is among allowed URLs.

    ``counts`` holds how often each n-gram stands in ``allowed`` and in ``blocked``
    URLs.  Each probability is smoothed by that after a context one shorter.
    """
    sums = [F.sum("allowed").alias("allowed"), F.sum("blocked").alias("blocked")]
    total, even = counts.agg(*sums).first(), F.lit(1 / (1 << CHAR_BITS))
    known = None
    for size in range(1, LONGEST + 1):
        grams = counts.groupBy(_last("gram", size).alias("gram")).agg(*sums)
        if known is None:
            all_of = {f"_{side}": F.lit(total[side] or 0) for side in ("allowed", "blocked")}
            grams = grams.withColumns({**all_of, "p_allowed": even, "p_blocked": even})
        else:
            context = known.select(F.col("gram").alias("_context"), F.col("allowed").alias("_allowed"), F.col("blocked").alias("_blocked"))
            shorter = known.select(F.col("gram").alias("_shorter"), "p_allowed", "p_blocked")
            if size <= 3:  # at most 128 * 128 rows
                context, shorter = F.broadcast(context), F.broadcast(shorter)
            grams = grams.join(context, F.shiftright("gram", CHAR_BITS) == F.col("_context"))
            grams = grams.join(shorter, _last("gram", size - 1) == F.col("_shorter"))
        smoothed = [
            ((F.col(side) + SMOOTHING * F.col(f"p_{side}")) / (F.col(f"_{side}") + SMOOTHING)).alias(f"p_{side}") for side in ("allowed", "blocked")
        ]
        known = grams.select("gram", "allowed", "blocked", *smoothed).checkpoint()
    return known.select("gram", F.ln(F.col("p_allowed") / F.col("p_blocked")).alias("ratio"))


def url_scores(urls: DataFrame) -> DataFrame | None:
    """``row`` and ``score`` of every URL: the mean ratio of its characters.

    ``urls`` has a distinct ``row``, the ``url``, and ``allowed``, which is null for
    URLs not to learn from.  Null and empty URLs are left out.  Returns None unless
    there are both allowed and blocked URLs.
    """
    coded = with_text_columns(urls, "url", lambda: lambda texts: {"grams": url_grams(texts)}, {"grams": "array<bigint>"})
    grams = coded.select("row", "allowed", F.explode("grams").alias("gram"))
    counts = grams.groupBy("gram").agg(F.count_if("allowed").alias("allowed"), F.count_if(~F.col("allowed")).alias("blocked")).checkpoint()
    if not all(counts.agg(F.max("allowed"), F.max("blocked")).first()):
        return None
    placed = grams.select("row", "gram").where(F.col("gram") != _STARTS)
    return placed.join(gram_ratios(counts), "gram").groupBy("row").agg(F.avg("ratio").alias("score"))


def balanced_threshold(scored: DataFrame) -> float:
    """The ``score`` that leaves equal shares of ``allowed`` and of blocked URLs on the wrong side."""
    rows = scored.groupBy("allowed", F.floor(F.col("score") * _BINS).alias("bin")).count().collect()
    blocked = {r["bin"]: r["count"] for r in rows if not r["allowed"]}
    allowed = {r["bin"]: r["count"] for r in rows if r["allowed"]}
    if not blocked or not allowed:
        return 0.0
    n_blocked, n_allowed = sum(blocked.values()), sum(allowed.values())
    cuts = range(min(min(blocked), min(allowed)), max(max(blocked), max(allowed)) + 2)

    def worse(cut: int) -> float:
        passed = sum(n for b, n in blocked.items() if b >= cut) / n_blocked
        lost = sum(n for b, n in allowed.items() if b < cut) / n_allowed
        return max(passed, lost)

    least = min(map(worse, cuts))
    best = [cut for cut in cuts if worse(cut) == least]
    return best[len(best) // 2] / _BINS


def filter_urls(pages: DataFrame, rules: dict[str, str] = HOST_RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the models' ``score`` of every page.

    The verdict is the rule's, else the models'.  They learn from the URLs with a
    rule, but for a fifth of the distinct ones, by hash, which sets the threshold.
    A URL that is null or empty has no score and is allowed, as is every URL
    without a rule where the rules label no URLs of both kinds.  Repeated rows are
    judged alike.
    """
    checkpoint_root(pages.sparkSession)
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", "url").withColumns({"host": host, "path": path}).withColumn("rule", host_rule(F.col("host"), F.col("path"), rules))
    by_rule = F.create_map(*[F.lit(x) for item in rules.items() for x in item])[F.col("rule")]
    parts = parts.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    held = F.pmod(F.xxhash64("url"), F.lit(5)) == 0
    scores = url_scores(parts.select("row", "url", F.when(~held, by_rule == ALLOW).alias("allowed")))
    if scores is None:
        scored, threshold = parts.withColumn("score", F.lit(None).cast("double")), 0.0
    else:
        scored = parts.join(scores, "row", "left").checkpoint()
        threshold = balanced_threshold(scored.where(held & F.col("score").isNotNull() & F.col("rule").isNotNull()).select("score", (by_rule == ALLOW).alias("allowed")))
    verdict = F.coalesce(by_rule, F.when(F.col("score") < threshold, BLOCK).otherwise(ALLOW))
    return scored.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "score")
