"""Adding columns computed from a text column, batch by batch, in Arrow.

The operators of this package that read whole texts share one way through Python: Spark
splits and schedules the rows, each task gets Arrow batches of a bounded size, and every
other column passes through untouched.
"""
from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: Texts handed to a compute function at once.
SLICE = 256

_ARROW = {T.LongType(): pa.int64(), T.IntegerType(): pa.int32(), T.DoubleType(): pa.float64(),
          T.BooleanType(): pa.bool_(), T.StringType(): pa.string(), T.BinaryType(): pa.binary(),
          T.ArrayType(T.LongType()): pa.list_(pa.int64()), T.ArrayType(T.DoubleType()): pa.list_(pa.float64()),
          T.ArrayType(T.StringType()): pa.list_(pa.string())}


def bound_batches(spark: SparkSession, rows: int = 2000, size: str = "32m") -> None:
    """Bound the Arrow batches of this session, so that long texts don't add up in a task."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", size)


def with_text_columns(df: DataFrame, text: str, compute: Callable[[list[str]], Sequence[Sequence]],
                      fields: Sequence[tuple[str, T.DataType]], keep_text: bool = True) -> DataFrame:
    """``df`` with the columns ``fields``, computed from the column ``text``.

    ``compute`` takes a list of texts (null counts as empty) and returns one sequence of
    values per field. A column of ``df`` that has the name of a new one, in any case, is
    replaced. ``keep_text=False`` drops the text column from the result.
    """
    bound_batches(df.sparkSession)
    new = {name.lower() for name, _ in fields}
    kept = [i for i, f in enumerate(df.schema.fields)
            if f.name.lower() not in new and (keep_text or f.name.lower() != text.lower())]
    at = [f.name.lower() for f in df.schema.fields].index(text.lower())
    schema = T.StructType([df.schema.fields[i] for i in kept] + [T.StructField(n, t) for n, t in fields])
    kinds = [_ARROW[t] for _, t in fields]
    names = [f.name for f in schema.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE):
                part = batch.slice(start, SLICE)
                values = compute([t or "" for t in part.column(at).to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [part.column(i) for i in kept] + [pa.array(v, k) for v, k in zip(values, kinds)], names)

    return df.mapInArrow(run, schema)
