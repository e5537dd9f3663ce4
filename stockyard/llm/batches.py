"""Run a function over the texts of a DataFrame, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.session import spread


def map_texts(docs: DataFrame, columns: list[str], schema: str,
              work: Callable[[list[list]], list[list]], stored: bool = True) -> DataFrame:
    """``work`` maps lists of column values to lists of output values, in the schema's order.

    Only ``columns`` leave the scan, so other columns, whatever their names, cost nothing and
    cannot clash. ``stored`` rows, read from files or a checkpoint, are spread over the cores if
    they come in few partitions; counting those of a frame with shuffles would run them twice.
    """
    from pyspark.sql.types import StructType
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # a slice bounds what Python holds at once, however long its texts are
            for start in range(0, batch.num_rows, 1000):
                rows = batch.slice(start, 1000)
                made = work([column.to_pylist() for column in rows.columns])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(v, type=f.type) for v, f in zip(made, arrow, strict=True)], schema=arrow)

    picked = docs.select(*(F.col(f"`{c}`") for c in columns))
    return (spread(picked, columns[0]) if stored else picked).mapInArrow(run, schema)
