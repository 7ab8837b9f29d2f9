"""Feeding groups of rows to a NumPy function while a partition streams by."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from docshift.udf import ship_by_value

ship_by_value(__name__)


def map_groups(rows: DataFrame, key: str, fn: Callable[[pa.Table], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Apply ``fn`` to the rows of each ``key`` (a long); groups must be of bounded size.

    Unlike a grouped pandas function, thousands of two-row groups cost no conversion each: rows come
    in Arrow batches sorted by key, and only a group that may go on in the next batch is held back.
    """

    def run(batches):
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch.column(batch.schema.get_field_index(key))
            ends = pc.run_end_encode(keys).run_ends.to_pylist()
            start = 0
            for end in ends:
                if held and held[-1].column(keys_at)[0].as_py() != keys[start].as_py():
                    yield from fn(pa.Table.from_batches(held))
                    held = []
                keys_at = batch.schema.get_field_index(key)
                held.append(batch.slice(start, end - start))
                start = end
        if held:
            yield from fn(pa.Table.from_batches(held))

    return rows.repartition(key).sortWithinPartitions(key).mapInArrow(run, schema)
