"""Columns computed from whole texts in Arrow batches on the executors."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Rows that are worked on at a time; a batch from Spark may hold many more.
ROWS_AT_ONCE = 512


def in_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that what is made of them stays small."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(start, ROWS_AT_ONCE)


def bounded(sizes: Sequence[int], most: int) -> Iterator[tuple[int, int]]:
    """Starts and ends of successive rows whose `sizes` sum up to `most`, or of a single larger row."""
    start, total = 0, 0
    for i, size in enumerate(sizes):
        if i > start and total + size > most:
            yield start, i
            start, total = i, 0
        total += size
    if len(sizes):
        yield start, len(sizes)


def packed(docs: DataFrame) -> DataFrame:
    """`doc_id` and `text` of the documents, and all but the text in `rest`.

    So their own columns can't clash with those that an operator adds.
    """
    rest = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text"))
    return docs.select("doc_id", "text", rest.alias("rest"))


def unpacked(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns that `docs` had before it was packed."""
    return rows.select(*(c if c == "text" else F.col(f"rest.`{c}`") for c in docs.columns))


def add_text_columns(
    docs: DataFrame, columns: str, compute: Callable[[Sequence[str]], Sequence[Sequence]]
) -> DataFrame:
    """`docs` with further `columns` (a DDL string) that `compute` makes from `text`.

    `compute` gets some hundred texts at a time, "" for NULL, and returns one list or Arrow array for each column.
    An existing column of the same name, in any letter case, is replaced.
    """
    added = StructType.fromDDL(columns)
    taken = {f.name.lower() for f in added} - {"text"}
    docs = docs.drop(*(c for c in docs.columns if c.lower() in taken))
    kept = [f for f in docs.schema if f.name not in added.names]
    schema = StructType([*kept, *added])
    types = to_arrow_schema(added)

    def run(batches):
        for batch in in_slices(batches):
            made = compute([t or "" for t in batch.column("text").to_pylist()])
            arrays = [v.cast(f.type) if isinstance(v, pa.Array) else pa.array(v, type=f.type) for v, f in zip(made, types, strict=True)]
            own = [batch.column(f.name) for f in kept]
            yield pa.RecordBatch.from_arrays([*own, *arrays], names=schema.names)

    return docs.mapInArrow(run, schema)
