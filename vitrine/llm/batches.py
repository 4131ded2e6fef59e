"""Run a plain Python function over columns of a DataFrame, a bounded slice at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_ROWS = 256

Columns = dict[str, list]


def map_columns(
    df: DataFrame, function: Callable[[Columns], Columns], schema: str | StructType
) -> DataFrame:
    """Apply ``function`` to the columns of ``df`` as lists of Python values.

    It gets at most ``SLICE_ROWS`` rows at a time, so that a batch of very long
    texts is never held twice, and returns the columns of ``schema``.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                columns = batch.slice(start, SLICE_ROWS).to_pydict()
                yield pa.RecordBatch.from_pydict(function(columns), schema=arrow)

    return df.mapInArrow(run, schema)


def by_length(texts: list[str], most: int = 1_000_000) -> Iterator[slice]:
    """Slices of ``texts`` of at most ``most`` characters each, or of one longer text."""
    start = held = 0
    for k, text in enumerate(texts):
        if held and held + len(text) > most:
            yield slice(start, k)
            start, held = k, 0
        held += len(text)
    if start < len(texts):
        yield slice(start, len(texts))
