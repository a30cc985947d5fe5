"""Arrow-batched work on whole texts inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Bytes of one Arrow batch sent to a Python worker; a single longer text still travels whole.
BATCH_BYTES = 4 * 1024 * 1024

# Texts handed to the working function at once, by their summed length in characters.
PART_CHARS = 1_000_000

SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"
HITS = "array<struct<item_id:bigint,score:double,overlap:double,question:double,answer:double,first_word:bigint>>"
_ARROW = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "array<string>": pa.list_(pa.string()),
    "array<bigint>": pa.list_(pa.int64()),
    "array<float>": pa.list_(pa.float32()),
    HITS: pa.list_(
        pa.struct(
            [("item_id", pa.int64()), ("score", pa.float64()), ("overlap", pa.float64())]
            + [("question", pa.float64()), ("answer", pa.float64()), ("first_word", pa.int64())]
        )
    ),
    SPANS: pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])),
}

Columns = dict[str, list]
Work = Callable[[list[str]], Columns]


def _parts(batch: pa.RecordBatch, text_col: str) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    texts = batch.column(text_col).to_pylist()
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text or "") > PART_CHARS:
            yield batch.slice(start, i - start), texts[start:i]
            start, size = i, 0
        size += len(text or "")
    if start < len(texts):
        yield batch.slice(start), texts[start:]


def with_text_columns(df: DataFrame, text_col: str, make_work: Callable[[], Work], columns: dict[str, str]) -> DataFrame:
    """Replace ``text_col`` by ``columns`` (name to type), computed from the whole texts.

    ``make_work`` runs once per task and returns the function that turns a list
    of texts (nulls included) into one list per column.  The other columns of
    ``df`` pass through untouched, so wide integers and nulls keep their values;
    one with the name of a new column is replaced by it.  The session sends Arrow
    batches of bounded size from then on.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    kept = [f for f in df.schema.fields if f.name != text_col and f.name not in columns]
    added = StructType.fromDDL(", ".join(f"`{k}` {v}" for k, v in columns.items()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make_work()
        for batch in batches:
            for part, texts in _parts(batch, text_col):
                made = work(texts)
                arrays = [part.column(f.name) for f in kept] + [pa.array(made[k], _ARROW[v]) for k, v in columns.items()]
                yield pa.RecordBatch.from_arrays(arrays, [*(f.name for f in kept), *columns])

    return df.mapInArrow(run, StructType([*kept, *added.fields]))


def documents_of(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the id and the text, so that other columns of the caller cannot clash."""
    return df.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
