"""Word handling shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def utf8(text: str | Column) -> Column:
    """A text column as UTF-8 bytes, empty where NULL.

    On bytes, Python's ``lower`` changes A-Z only and ``split`` cuts at space, tab, line
    feed, vertical tab, form feed and carriage return only.
    """
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")).cast("binary")


def map_texts(docs: DataFrame, keep: dict[str, Column], text: str,
              fn: Callable[[list[bytes]], dict[str, list | pa.Array]], schema: str) -> DataFrame:
    """Add columns computed from whole texts, a batch of rows at a time.

    ``keep`` names the columns carried along; ``fn`` takes the texts of a batch as UTF-8
    bytes and returns the new columns; ``schema`` describes ``keep`` and the new columns.
    """
    names = list(keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                new = fn(b.column(len(names)).to_pylist())
                cols = [b.column(i) for i in range(len(names))]
                yield pa.RecordBatch.from_arrays(
                    cols + [v if isinstance(v, (pa.Array, pa.ChunkedArray)) else pa.array(v) for v in new.values()],
                    names + list(new))

    picked = docs.select(*[c.alias(n) for n, c in keep.items()], utf8(text).alias("_text"))
    return picked.mapInArrow(run, schema)
