import os
from pathlib import Path

import pytest

# Spark's Python workers import the package, too.
os.environ["PYTHONPATH"] = os.pathsep.join([str(Path(__file__).resolve().parents[2]), os.environ.get("PYTHONPATH", "")])

WORDS = "the river runs past an old mill where two brothers once ground wheat for every farm in the valley, and nobody asked for more than a fair share."


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up documents: nulls, blanks, copies, a repeated row, a long text and a column with a clashing name."""
    long = " ".join(f"word{i % 977}" for i in range(60_000))
    rows = [
        (1, WORDS, "en", "a", 1, "x"),
        (2, WORDS, "en", "a", 1, None),
        (2, WORDS, "en", "a", 1, None),
        (3, None, "en", None, None, "x"),
        (4, "", None, "a", 0, "x"),
        (5, " \t\n", "en", "b", 3, "x"),
        (None, "Ça va très bien, merci. " * 30, "fr", "b", 3, "x"),
        (7, long, "en", "a", None, "x"),
        (8, "ſecret \u212aey \u00a0 İstanbul ½ ² 漢字", "xx", "c", 5, "x"),
        (2**60 + 1, "a b a b a b", "en", "a", 5, "x"),
    ]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, score string")
