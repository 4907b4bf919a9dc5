"""Token ids of a document collection as compressed binary blocks, in document order."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loomwork.llm.byte_ids import segment_encoder
from loomwork.llm.range_coder import decode_block, encode_block
from loomwork.llm.staging import partitions

BLOCKS = "shard int, shard_start long, n_tokens long, doc_ids binary, lengths binary, ids binary"


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, end_id: int, block_tokens: int = 1 << 20
) -> None:
    """Tokenize every whole ``text`` and write the ids under ``path`` in ``doc_id`` order.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are ignored. Documents
    are range-partitioned by id, so shard k holds smaller ids than shard k + 1. A shard is
    a Parquet file of blocks (see ``range_coder``) of whole documents, closed once they
    hold ``block_tokens`` ids; a longer document gets a longer block. Null text counts as
    empty (just ``end_id``), repeated rows are all written, a null ``doc_id`` is an error.
    """

    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = segment_encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        shard, start = TaskContext.get().partitionId(), 0
        doc_ids: list[int] = []
        parts: list[bytes] = []
        held = 0

        def close() -> pa.RecordBatch:
            lengths = np.array([len(p) // 4 for p in parts], "<u4")
            ids = encode_block(np.frombuffer(b"".join(parts), "<u4"))
            row = (shard, start, held, np.array(doc_ids, "<i8").tobytes(), lengths.tobytes(), ids)
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([v], t)
                    for v, t in zip(row, [pa.int32(), pa.int64(), pa.int64()] + [pa.binary()] * 3)
                ],
                ["shard", "shard_start", "n_tokens", "doc_ids", "lengths", "ids"],
            )

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                parts.append(encoder.encode(text.as_py()) + end)
                doc_ids.append(doc_id)
                held += len(parts[-1]) // 4
                if held >= block_tokens:
                    yield close()
                    start += held
                    doc_ids, parts, held = [], [], 0
        if parts:
            yield close()

    (
        docs.select("doc_id", "text")
        .repartitionByRange(partitions(docs.sparkSession), "doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(blocks, BLOCKS)
        .write.parquet(path)
    )


def decoded_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The documents of blocks, one batch per block; nothing of a block is kept after it."""
    for batch in batches:
        for row in batch.to_pylist():
            ids = decode_block(row["ids"]).astype("<u4")
            doc_ids = np.frombuffer(row["doc_ids"], "<i8")
            lengths = np.frombuffer(row["lengths"], "<u4").astype(np.int64)
            bounds = np.concatenate([[0], np.cumsum(lengths)])
            # Arrow never lets go of memoryviews made into an array, so it gets the bounds.
            cuts = pa.array(4 * bounds, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(len(doc_ids), row["shard"], np.int32)),
                    pa.array(doc_ids),
                    pa.array(bounds[:-1] + row["shard_start"]),
                    pa.array(lengths),
                    pa.Array.from_buffers(
                        pa.binary(), len(doc_ids), [None, cuts.buffers()[1], pa.py_buffer(ids)]
                    ),
                ],
                ["shard", "doc_id", "start", "n_tokens", "ids"],
            )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode every block under ``path``: doc_id, start (ids of all documents before it),
    n_tokens and ids (little-endian unsigned 32-bit). Damaged blocks raise an error."""

    blocks = spark.read.schema(BLOCKS).parquet(path)
    # One row per shard: the shards' totals place them behind one another.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    bases = (
        blocks.groupBy("shard")
        .agg(F.sum("n_tokens").alias("total"))
        .select("shard", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    )
    return (
        blocks.mapInArrow(
            decoded_documents, "shard int, doc_id long, start long, n_tokens long, ids binary"
        )
        .join(F.broadcast(bases), "shard")
        .select("doc_id", (F.col("start") + F.col("base")).alias("start"), "n_tokens", "ids")
    )

