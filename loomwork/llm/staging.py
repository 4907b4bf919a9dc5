"""Size-checked lookups and sorted groups shared by the operators here."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType

#: Lookup tables up to this size are sent to every executor.
BROADCAST_BYTES = 64 << 20


def table_bytes(df: DataFrame) -> int:
    """Size of all values, counting at least 16 bytes for each."""
    sizes = [F.lit(0)]
    for field in df.schema.fields:
        column = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (StringType, BinaryType)):
            sizes.append(F.coalesce(F.octet_length(column), F.lit(0)))
        elif isinstance(field.dataType, ArrayType):
            sizes.append(F.coalesce(F.size(column), F.lit(0)) * 8)
    fixed = F.lit(16 * len(df.columns)).cast("long")
    return df.agg(F.sum(reduce(Column.__add__, sizes, fixed))).first()[0] or 0


def lookup(big: DataFrame, small: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join a wide table with a staged, narrow one.

    The narrow side is measured first. It is broadcast when its values, long ones and arrays
    included, take up to ``BROADCAST_BYTES``, so the wide rows stay where they are; a larger
    one takes a shuffled join, whose skewed partitions adaptive execution splits.
    """
    if table_bytes(small) <= BROADCAST_BYTES:
        small = F.broadcast(small)
    return big.join(small, on, how)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or one like it that no column of ``df`` has."""
    taken = {column.lower() for column in df.columns}
    while name in taken:
        name += "_"
    return name


def partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def sorted_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Cut a stream sorted by ``keys`` into one table per key, holding one group at a time."""
    held: list[pa.RecordBatch] = []
    current = None
    for batch in batches:
        columns = [batch.column(k).to_pylist() for k in keys]
        start = 0
        for row, key in enumerate(zip(*columns)):
            if key != current:
                if row > start:
                    held.append(batch.slice(start, row - start))
                if held:
                    yield pa.Table.from_batches(held)
                held, current, start = [], key, row
        if batch.num_rows > start:
            held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)
