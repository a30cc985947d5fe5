"""Line-first text cleaning, in DataFrame expressions only.

Every line is checked by punctuation, navigation and boilerplate rules.  Failing
lines are removed, and a document that loses too much of its text is rejected.
Boilerplate is known by its phrases, or in any language by how many different
documents of a source share the line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gavel.operators.sizing import checked_broadcast
from gavel.session import stored

BLANKS = " \t\n\x0b\f\r"  # white space between words
SYMBOLS = r"[#*$%&|<>]"
PUNCTUATION = r"[.,;:!?…。，！？،؟।]"

SEPARATORS = r"\s[|›»•·]\s"  # between the entries of a menu or table row

# Phrases of the sentences that sites put around their articles.
BOILERPLATE = (
    "all rights reserved",
    "privacy policy",
    "cookie policy",
    "accept cookies",
    "uses cookies",
    "terms of use",
    "terms of service",
    "click here",
    "sign up for",
    "subscribe to our",
    "enable javascript",
    "skip to content",
)

SHARED_PART = 0.01  # of a source's documents: a line in so many is boilerplate,
SHARED_BY = 20  # if they are at least so many,
DIFFERENT_PART = 0.5  # and so many of them are different texts, not copies of each other

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_SYMBOL_SHARE = 0.1  # of a line's characters
NAVIGATION_WORDS = 4  # a line of so few words without punctuation is a menu entry
UNPUNCTUATED_WORDS = 15  # a longer line without punctuation is no prose
MIN_KEPT_SHARE = 0.5  # of the characters outside white space
_INDEX_BITS = 28


def _n(array: Column | str) -> Column:
    return F.size(array).cast("bigint")


def _spaced(text: Column) -> Column:
    for blank in BLANKS[1:]:
        text = F.replace(text, F.lit(blank), F.lit(" "))
    return text


def _solid(text: Column) -> Column:
    return F.length(F.replace(_spaced(text), F.lit(" "), F.lit("")))


def line_passes(line: Column) -> Column:
    """Whether a line is prose by the punctuation, navigation and boilerplate rules; blank lines are."""
    words = F.size(F.array_remove(F.split(_spaced(line), " "), ""))
    symbols = F.regexp_count(line, F.lit(SYMBOLS)) > MAX_SYMBOL_SHARE * F.length(line)
    shouts = F.regexp_count(line, F.lit(r"[!?]{2,}")) * 5 > words
    bare = ~line.rlike(PUNCTUATION) & ((words <= NAVIGATION_WORDS) | (words > UNPUNCTUATED_WORDS))
    menu = F.regexp_count(line, F.lit(SEPARATORS)) * 4 > words
    boilerplate = F.lower(line).rlike("|".join(BOILERPLATE))
    return (words == 0) | ~(symbols | shouts | bare | menu | boilerplate)


def _print(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(BLANKS)))


def _by_source(lines: DataFrame) -> DataFrame:
    """One row per source with its lines: at most 1 / SHARED_PART times as many as a document has on average."""
    return checked_broadcast(stored(lines.groupBy("source").agg(F.collect_list("line").alias("shared")), "shared_lines"))


def shared_lines(docs: DataFrame) -> DataFrame:
    """Per ``source``, checksums of the lines that many different documents have (``shared``).

    Copies of one document share all of their lines, which makes none of them
    boilerplate.  So a second pass over the frequent lines looks at what else stands in
    their documents: the smallest checksum of another line is nearly always the
    same in copies, and hardly ever in different texts.
    """
    blank = F.xxhash64(F.lit(""))
    prints = docs.select("source", F.sort_array(F.array_remove(F.array_distinct(F.transform(F.split("text", "\n"), _print)), blank)).alias("lines"))
    counts = prints.select("source", F.explode("lines").alias("line")).groupBy("source", "line").agg(F.count("*").alias("n"))
    sizes = docs.groupBy(F.col("source").alias("_source")).agg(F.count("*").alias("all"))
    often = counts.where(F.col("n") >= SHARED_BY).join(sizes, F.col("source").eqNullSafe(F.col("_source"))).where(F.col("n") >= SHARED_PART * F.col("all"))
    frequent = _by_source(often).withColumnRenamed("source", "_source")
    held = prints.join(frequent, F.col("source").eqNullSafe(F.col("_source")))
    held = held.select("source", F.get("lines", F.lit(0)).alias("first"), F.get("lines", F.lit(1)).alias("second"), F.explode(F.array_intersect("lines", "shared")).alias("line"))
    other = F.when(F.col("line") == F.col("first"), F.col("second")).otherwise(F.col("first"))
    seen = held.groupBy("source", "line").agg(F.count("*").alias("n"), F.countDistinct(other).alias("texts"))
    return _by_source(seen.where(F.col("texts") >= DIFFERENT_PART * F.col("n")))


def _repeats(ordered: str, value, place) -> Column:
    """Places of the neighbours that share a value in a sorted array."""
    pairs = F.zip_with(ordered, F.slice(ordered, 2, F.size(ordered)), lambda a, b: F.when(value(a) == value(b), F.array(place(a), place(b))))
    return F.array_distinct(F.flatten(F.array_compact(pairs)))


def with_repeated_words(df: DataFrame, words: str, out: str) -> DataFrame:
    """Add how many words stand in a window of three words that occurs twice or more in the array ``words``.

    Each window becomes one number of a short hash and its place, so that sorting
    brings equal windows together; the few windows whose short hashes meet are
    compared again by a second, full hash.  Each remaining place then covers three
    words, less those that the next one covers too.
    """

    def window(i: Column) -> tuple[Column, Column, Column]:
        return F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)

    whole = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    keys = F.transform(whole, lambda w, i: F.shiftleft(F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)), _INDEX_BITS).bitwiseOR(i))
    # One step a column: each is used several times by the next.
    df = df.withColumn("_keys", F.sort_array(keys))
    near = _repeats("_keys", lambda k: F.shiftright(k, _INDEX_BITS), lambda k: k.bitwiseAND(F.lit((1 << _INDEX_BITS) - 1)).cast("int"))
    df = df.withColumn("_near", near).drop("_keys")
    df = df.withColumn("_full", F.array_sort(F.transform("_near", lambda i: F.struct(F.xxhash64(F.lit(1), *window(i)).alias("h"), i.alias("i")))))
    df = df.withColumn("_places", F.sort_array(_repeats("_full", lambda s: s["h"], lambda s: s["i"]))).drop("_near", "_full")
    gaps = F.zip_with("_places", F.slice("_places", 2, F.size("_places")), lambda a, b: F.coalesce(F.least(b - a, F.lit(3)), F.lit(3)))
    return df.withColumn(out, F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap).cast("bigint")).drop("_places")


def clean_documents(docs: DataFrame) -> DataFrame:
    """Statistics, verdict and cleaned ``text`` of every document.

    ``base_failed`` marks documents of under 50 words or with more than half of
    their words in repeated phrases.  ``kept`` is false for these and for
    documents of which less than half of the characters outside white space pass
    the line rules.  Null, empty and blank texts have no words and are not kept;
    repeated rows are judged alike; other columns are left out.  Documents without a
    ``source``, or all if there is no such column, count as one source.
    """
    source = F.col("source") if "source" in docs.columns else F.lit(None).cast("string")
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), source.alias("source"))
    shared = shared_lines(docs).withColumnRenamed("source", "_source").withColumnRenamed("shared", "_shared")
    df = docs.join(shared, F.col("source").eqNullSafe(F.col("_source")), "left")
    df = df.select("doc_id", F.col("text").alias("_text"), F.coalesce("_shared", F.array().cast("array<bigint>")).alias("_shared"))
    df = df.withColumn("_spaced", _spaced(F.col("_text")))
    df = df.withColumn("_words", F.array_remove(F.split("_spaced", " "), ""))
    df = df.withColumn("word_chars", F.length(F.replace("_spaced", F.lit(" "), F.lit(""))).cast("bigint")).drop("_spaced")
    df = with_repeated_words(df.withColumn("n_words", _n("_words")), "_words", "n_repeat_words").drop("_words")
    df = df.withColumn("_lines", F.split("_text", "\n"))
    df = df.withColumn("_solid", F.filter("_lines", lambda line: F.btrim(line, F.lit(BLANKS)) != ""))
    df = df.withColumn("_good", F.filter("_lines", lambda line: line_passes(line) & ~F.array_contains("_shared", _print(line))))
    df = df.withColumn("_cleaned", F.array_join("_good", "\n"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    share = F.when(F.col("word_chars") > 0, _solid(F.col("_cleaned")) / F.col("word_chars")).otherwise(0.0)
    return df.select(
        "doc_id",
        "n_words",
        "word_chars",
        (F.length("_text") - F.length(F.regexp_replace("_text", f"{SYMBOLS}+", ""))).cast("bigint").alias("n_symbols"),
        (_n("_solid") - _n(F.array_distinct("_solid"))).alias("n_dup_lines"),
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (share >= MIN_KEPT_SHARE)).alias("kept"),
        share.alias("kept_share"),
        F.col("_cleaned").alias("text"),
    )


def quality_report(docs: DataFrame) -> DataFrame:
    """Statistics and verdict of every document, without its text."""
    return clean_documents(docs).drop("text")
