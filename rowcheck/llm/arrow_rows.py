"""Streams the rows of a DataFrame's tasks through a Python generator, in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: A batch ends once its rows weigh so much; a character weighs 1.
BATCH = 1 << 22


def _weight(value: object) -> int:
    if isinstance(value, str):
        return len(value)
    if isinstance(value, dict):
        return sum(map(_weight, value.values()))
    return 8 + sum(map(_weight, value)) if isinstance(value, list) else 8


def map_rows(df: DataFrame, function: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str) -> DataFrame:
    """``function`` applied to each task's rows in their order. It should hold back no more rows than it needs: batches are small, but tasks have no bound."""
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(column.to_pylist() for column in batch.columns))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, weight = [], 0
        batch = lambda: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), arrow.types)], schema=arrow)
        for row in function(rows(batches)):
            held.append(row)
            weight += sum(map(_weight, row))
            if weight >= BATCH:
                yield batch()
                held, weight = [], 0
        if held:
            yield batch()

    return df.mapInArrow(run, schema)
