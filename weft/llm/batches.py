"""Columns computed in Python from Arrow batches."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

ROWS_AT_ONCE = 512


def replace_column(df: DataFrame, column: str, fields: list[T.StructField],
                   prepare: Callable[[], Callable[[list], list[list]]]) -> DataFrame:
    """Replace ``column`` by ``fields``, computed in tasks; rows are neither added nor dropped.

    ``prepare`` runs once in each task and returns the function that turns a list of values into
    one list for each field. A task holds ``ROWS_AT_ONCE`` converted values at a time.
    """
    others = [f for f in df.schema.fields if f.name != column]
    schema = T.StructType(others + fields)
    names = [f.name for f in others]

    def run(batches):
        arrow = to_arrow_schema(schema)
        compute = prepare()
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                made = compute(part.column(column).to_pylist())
                arrays = [part.column(n).cast(arrow.field(n).type) for n in names]
                arrays += [pa.array(v, arrow.field(f.name).type) for v, f in zip(made, fields, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, schema=arrow)

    return df.mapInArrow(run, schema)
