"""Walking through sorted rows group by group, for steps that depend on all earlier ones.

Columns cannot state a step whose outcome decides the next one. Such rows are
shuffled by their group, sorted, and read as a stream in each task; many
groups share a task, and none costs a call of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

SEND_ROWS = 10_000


def walk_groups(
    rows: DataFrame, key: list[str], order: list[Column | str], step: Callable[[Iterator[dict]], Iterable[tuple]], fields: str
) -> DataFrame:
    """The rows that ``step`` makes of each group's rows, given in ``order``; ``fields`` is their schema."""
    schema = T.StructType.fromDDL(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(schema)
        given = (row for batch in batches for row in batch.to_pylist())
        made = (new for _, group in groupby(given, key=lambda r: [r[k] for k in key]) for new in step(group))
        while held := list(islice(made, SEND_ROWS)):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), arrow.types)], schema=arrow)

    return rows.repartition(*key).sortWithinPartitions(*key, *order).mapInArrow(run, schema)
