"""Apply a Python function to whole texts in bounded pieces of Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

PIECE_BYTES = 4 << 20


def pieces(batch: pa.RecordBatch, text: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch into row ranges of about PIECE_BYTES of text, one row at least."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_pylist()
    start = held = 0
    for i, n in enumerate(sizes):
        if i > start and held + n > PIECE_BYTES:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += n
    if len(sizes) > start:
        yield batch.slice(start)


def own_prefix(df: DataFrame) -> str:
    """A prefix for columns that an operator adds for itself: no column of ``df`` begins with it."""
    prefix = "_own"
    while any(name.lower().startswith(prefix) for name in df.columns):
        prefix += "_"
    return prefix


def with_text_columns(df: DataFrame, text: str, schema: str,
                      make: Callable[[], Callable[[list[str]], list[list]]], keep_text: bool = True) -> DataFrame:
    """Add the columns of ``schema``, computed from the column ``text`` (null counts as empty).

    ``make`` runs once per task and returns a function from a list of texts to
    one list of values per new column. Columns of ``df`` with the same names
    are replaced; all others pass through, ``text`` only if ``keep_text``.
    """
    new = StructType.fromDDL(schema)
    base = df.drop(*(n for n in new.names if n != text))
    old = [f for f in base.schema.fields if f.name not in new.names and (keep_text or f.name != text)]
    target = StructType(old + new.fields)
    arrow = to_arrow_schema(target)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            for piece in pieces(batch, text):
                values = work([t or "" for t in piece.column(text).to_pylist()])
                added = [pa.array(v, arrow.field(n).type) for n, v in zip(new.names, values)]
                yield pa.RecordBatch.from_arrays([*(piece.column(f.name) for f in old), *added], names=target.names)

    return base.mapInArrow(run, target)
