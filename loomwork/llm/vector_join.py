"""Similarity join of vectors by epsilon grid order.

Unit vectors are projected on their leading principal directions and sorted by the cells
of a grid whose width is the largest distance at which two vectors still link. Pairs of
sequence intervals are joined recursively; an interval pair whose boxes lie further apart
than that distance in the projection can't hold a link and is skipped.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomwork.llm.components import class_report
from loomwork.llm.link_blocks import spanning_labels
from loomwork.llm.staging import partitions, sorted_groups
from loomwork.session import stage

_LEAF = 256


def _unit(column) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def principal_directions(vectors: DataFrame, dimensions: int, sample_rows: int) -> np.ndarray:
    """Leading directions of a fixed sample of ``sample_rows`` vectors (smallest hashed ids).
    They only steer the sort order: any directions give the same links."""
    rows = vectors.orderBy(F.xxhash64("class_id"), "class_id").limit(sample_rows).toArrow()
    if not rows.num_rows:
        return np.zeros((1, dimensions))
    unit = _unit(rows["embedding"])
    _, axes = np.linalg.eigh(np.cov(unit.T, bias=True).reshape(unit.shape[1], -1))
    return axes[:, ::-1][:, :dimensions]


def grid_order_join(
    left: np.ndarray, right: np.ndarray, axes: int, reach: float, least_cosine: float, same: bool
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of linked rows; the first ``axes`` columns are the projection."""

    def join(a: int, b: int, c: int, d: int):
        if same and c < a:
            return
        own, other = left[a:b, :axes], right[c:d, :axes]
        gap = np.maximum(own.min(0) - other.max(0), other.min(0) - own.max(0)).clip(0)
        if gap @ gap > reach * reach:
            return
        if max(b - a, d - c) > _LEAF:
            if same and (a, b) == (c, d):
                m = (a + b) // 2
                yield from join(a, m, a, m)
                yield from join(a, m, m, b)
                yield from join(m, b, m, b)
            elif b - a >= d - c:
                m = (a + b) // 2
                yield from join(a, m, c, d)
                yield from join(m, b, c, d)
            else:
                m = (c + d) // 2
                yield from join(a, b, c, m)
                yield from join(a, b, m, d)
            return
        linked = left[a:b, axes:] @ right[c:d, axes:].T >= least_cosine
        if same and (a, b) == (c, d):
            linked = np.triu(linked, 1)
        i, j = np.nonzero(linked)
        if len(i):
            yield i + a, j + c

    if len(left) and len(right):
        yield from join(0, len(left), 0, len(right))


def link_vectors(
    vectors: DataFrame,
    least_cosine: float = 0.93,
    dimensions: int = 4,
    block_rows: int = 2048,
    sample_rows: int = 5000,
) -> DataFrame:
    """Link vectors of equal ``label`` whose cosine, in double precision, is large enough.

    ``vectors`` needs vec_id, embedding (array of float or double) and label; other columns
    are ignored. Returns per row: vec_id, n_links, component_id (smallest vec_id reachable
    over links) and kept. Rows with a null label, or an embedding that is null, empty, zero
    or has null or non-finite components, link with nothing. Vectors of different lengths
    never link. Equal vectors are joined once, as one class with its number of rows.
    """
    size = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    usable = F.col("label").isNotNull() & (size > 0) & (size < float("inf"))
    keyed = vectors.select(
        "vec_id",
        F.when(usable, F.col("label")).alias("label"),
        F.when(usable, F.col("embedding")).alias("embedding"),
        F.xxhash64("embedding").alias("key_a"),
        F.xxhash64(F.lit(1), "embedding").alias("key_b"),
    )
    key = ["label", "key_a", "key_b"]
    classes = stage(
        keyed.where("label is not null")
        .groupBy(*key)
        .agg(
            F.min("vec_id").alias("class_id"),
            F.count("*").alias("class_size"),
            F.first("embedding").alias("embedding"),
            F.first(F.size("embedding")).alias("length"),
        ),
        "vector-classes",
    )
    members = keyed.drop("embedding").join(classes.drop("embedding", "length"), key, "left")
    # Links exist up to this distance of unit vectors; the margin covers rounding.
    reach = math.sqrt(max(0.0, 2 - 2 * least_cosine)) + 1e-9
    parts, edges = [], []
    for (length,) in classes.select("length").distinct().collect():
        found = _link_classes(
            classes.where(F.col("length") == length), least_cosine, reach, dimensions, block_rows, sample_rows
        )
        parts.append(found.where("n_links is not null").select("class_id", "n_links"))
        edges.append(found.where("root is not null").select(F.col("class_id").alias("a"), F.col("root").alias("b")))
    if not parts:
        none = classes.select("class_id", F.lit(0).cast("long").alias("n_links"))
        parts, edges = [none], [none.toDF("a", "b")]
    for part, edge in zip(parts[1:], edges[1:]):
        parts[0], edges[0] = parts[0].unionByName(part), edges[0].unionByName(edge)
    return class_report(members, parts[0], edges[0], "vec_id")


def _link_classes(classes, least_cosine, reach, dimensions, block_rows, sample_rows) -> DataFrame:
    axes = principal_directions(classes, dimensions, sample_rows)
    count = axes.shape[1]
    kind = classes.schema["label"].dataType.simpleString()
    element = classes.schema["embedding"].dataType.simpleString()

    def projected(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                place = _unit(batch.column("embedding")) @ axes
                cells = np.floor(place / reach).astype(np.int32)
                lists = pa.FixedSizeListArray.from_arrays(pa.array(cells.ravel()), count)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, lists.cast(pa.list_(pa.int32()))], [*batch.schema.names, "cells"]
                )

    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["label"]):
            for start in range(0, group.num_rows, block_rows):
                rows = group.slice(start, block_rows).combine_chunks()
                place = _unit(rows["embedding"]) @ axes
                yield pa.RecordBatch.from_pylist(
                    [
                        {
                            "label": rows["label"][0].as_py(),
                            "low": place.min(0).tolist(),
                            "high": place.max(0).tolist(),
                            "ids": rows["class_id"].to_pylist(),
                            "sizes": rows["class_size"].to_pylist(),
                            "values": rows["embedding"].combine_chunks().flatten().to_numpy().tobytes(),
                        }
                    ],
                    schema=block_schema,
                )

    arrow_kind = {"int": pa.int32(), "bigint": pa.int64(), "string": pa.string(), "smallint": pa.int16()}[kind]
    block_schema = pa.schema(
        [
            ("label", arrow_kind),
            ("low", pa.list_(pa.float64())),
            ("high", pa.list_(pa.float64())),
            ("ids", pa.list_(pa.int64())),
            ("sizes", pa.list_(pa.int64())),
            ("values", pa.binary()),
        ]
    )
    columns = classes.select("label", "class_id", "class_size", "embedding")
    ordered = (
        columns.mapInArrow(
            projected,
            f"label {kind}, class_id long, class_size long, embedding {element}, cells array<int>",
        )
        .repartitionByRange(partitions(classes.sparkSession), "label", "cells", "class_id")
        .sortWithinPartitions("label", "cells", "class_id")
        .mapInArrow(
            blocks,
            f"label {kind}, low array<double>, high array<double>, ids array<long>, "
            "sizes array<long>, values binary",
        )
        .withColumn("block", F.monotonically_increasing_id())
    )
    ordered = stage(ordered, "vector-blocks")
    # Boxes that come within reach share a cell of the first direction, give or take one.
    first_cell = F.floor(F.col("low")[0] / reach)
    last_cell = F.floor(F.col("high")[0] / reach)
    boxes = ordered.select("label", "block", "low", "high")
    own = boxes.withColumn("cell", F.explode(F.sequence(first_cell, last_cell)))
    near = boxes.withColumn("cell", F.explode(F.sequence(first_cell - 1, last_cell + 1))).toDF(
        "label", "other", "other_low", "other_high", "cell"
    )
    gap = " + ".join(
        f"pow(greatest(low[{i}] - other_high[{i}], other_low[{i}] - high[{i}], 0), 2)"
        for i in range(count)
    )
    pairs = (
        own.join(near, ["label", "cell"])
        .where((F.col("block") <= F.col("other")) & (F.expr(gap) <= reach * reach))
        .select("block", "other")
        .distinct()
    )
    payload = ordered.select("block", "ids", "sizes", "values")
    double = "double" in element

    def links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                yield join_blocks(row)

    def join_blocks(row: dict) -> pa.RecordBatch:
        same = row["block"] == row["other"]
        ids, sizes, points = [], [], []
        for side in ("",) if same else ("", "other_"):
            ids.append(np.array(row[side + "ids"], np.int64))
            sizes.append(np.array(row[side + "sizes"], np.int64))
            values = np.frombuffer(row[side + "values"], np.float64 if double else np.float32)
            unit = values.astype(np.float64).reshape(len(ids[-1]), -1)
            unit = unit / np.linalg.norm(unit, axis=1, keepdims=True)
            points.append(np.hstack([unit @ axes, unit]))
        shift = 0 if same else len(ids[0])
        all_ids, all_sizes = np.concatenate(ids), np.concatenate(sizes)
        n_links, hits = np.zeros(len(all_ids), np.int64), []
        for a, b in grid_order_join(points[0], points[-1], count, reach, least_cosine, same):
            b = b + shift
            np.add.at(n_links, a, all_sizes[b])
            np.add.at(n_links, b, all_sizes[a])
            hits.append((a.astype(np.int32), b.astype(np.int32)))
        root = all_ids[spanning_labels(len(all_ids), hits)]
        some = n_links > 0
        return pa.RecordBatch.from_arrays(
            [pa.array(all_ids[some]), pa.array(n_links[some]), pa.array(root[some])],
            ["class_id", "n_links", "root"],
        )

    other = payload.toDF("other", "other_ids", "other_sizes", "other_values")
    found = (
        pairs.join(payload, "block")
        .join(other, "other")
        .select("block", "other", *payload.columns[1:], *other.columns[1:])
        .repartition(partitions(classes.sparkSession), "block", "other")
        .mapInArrow(links, "class_id long, n_links long, root long")
    )
    return stage(found, "vector-links")
