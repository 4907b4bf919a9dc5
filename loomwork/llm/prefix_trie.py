"""A trie of the beginnings that conversations share, with totals for every subtree.

Each distinct sequence of first turns is a node. Its identity is an exact sum of hashes of
its numbered turns, so paths of any length are built by running sums that Spark splits into
buckets. The edges to the parents form the tree that ``roll_up`` decomposes by centroids.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomwork.llm.staging import lookup, partitions
from loomwork.operators.windows import running_totals
from loomwork.session import stage

#: Turns (or, as a power of two, ids) whose order is worked out together.
_BUCKET_BITS = 12
_ID_BLOCK_BITS = 8

_NODE = ["prefix", "depth"]


def roll_up(parents: list[int], sizes: list[int], values: list[tuple[int, int]]) -> list[list[int]]:
    """Totals of two values over the subtree of every node of a forest.

    ``parents`` holds each node's parent by number (-1 for a top), ``sizes`` any positive
    weight of each subtree, ``values`` the nodes' own values. A tree is split at its centroid,
    and so is each component that remains. The total of what hangs on a centroid is added to
    the nodes between it and its component's top. No component is larger than half of the one
    it came from, so long chains take no more steps than bushy trees.
    """
    sizes = list(sizes)
    totals = [[0, 0] for _ in parents]
    children: list[list[int]] = [[] for _ in parents]
    for node, parent in enumerate(parents):
        if parent >= 0:
            children[parent].append(node)
    removed = bytearray(len(parents))

    def split(top: int) -> tuple[int, int]:
        """Solve the component under ``top`` and return the sums of its values."""
        whole_a = whole_b = 0
        while True:
            half, centroid, heavier = sizes[top] / 2, top, top
            while heavier is not None:
                centroid = heavier
                heavier = next(
                    (c for c in children[centroid] if not removed[c] and sizes[c] > half), None
                )
            removed[centroid] = 1
            a, b = values[centroid]
            for child in children[centroid]:
                if not removed[child]:
                    below_a, below_b = split(child)
                    a += below_a
                    b += below_b
            whole_a += a
            whole_b += b
            node, cut = centroid, sizes[centroid]
            while True:
                totals[node][0] += a
                totals[node][1] += b
                if node == top:
                    break
                node = parents[node]
                sizes[node] -= cut
            if centroid == top:
                return whole_a, whole_b

    for node, parent in enumerate(parents):
        if parent < 0:
            split(node)
    return totals


def _paths(turns: DataFrame) -> DataFrame:
    """Every turn's place in its conversation (``depth``) and the identity of all turns up to it."""
    content = [F.coalesce(name, F.lit("")) for name in ("role", "text")]
    hashed = stage(
        turns.where("conv_id IS NOT NULL").select(
            F.col("conv_id").cast("long"),
            F.col("turn").cast("long"),
            F.xxhash64(*content).alias("hash_a"),
            F.xxhash64(F.lit(1), *content).alias("hash_b"),
            F.regexp_count(content[1], F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
            F.lit(1).alias("one"),
        ),
        "turn-hashes",
    )
    order = ["turn", "hash_a", "hash_b"]
    placed = running_totals(
        hashed, "conv_id", order, "one", F.shiftright("turn", _BUCKET_BITS), sum_col="depth"
    )
    # Two numbers of 14 digits, so that sums of many turns fit a decimal of 38.
    high, low = (
        F.xxhash64("depth", *names).bitwiseAND((1 << 46) - 1).cast("decimal(14,0)")
        for names in (("hash_a", "hash_b"), ("hash_b", "hash_a"))
    )
    own = (high * F.lit(10**14).cast("decimal(15,0)") + low).cast("decimal(28,0)")
    placed = stage(placed.select("conv_id", "depth", "words", own.alias("own")), "placed-turns")
    return stage(
        running_totals(
            placed, "conv_id", ["depth"], "own", F.shiftright("depth", _BUCKET_BITS), sum_col="prefix"
        ),
        "conversation-paths",
    )


def _member_digests(ends: DataFrame) -> DataFrame:
    """Per node, the SHA-256 of the ids of the conversations that end there.

    Ids are first joined in blocks, so the task that digests a node reads few rows even when
    very many conversations are the same, and holds one at a time.
    """
    block = F.shiftright("conv_id", _ID_BLOCK_BITS).alias("block")
    ids = F.sort_array(F.collect_list("conv_id")).cast("array<string>")
    blocks = ends.groupBy(*_NODE, block).agg(F.array_join(ids, ",").alias("ids"))

    def digested(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(found):
            prefix, depth = zip(*(key for key, _ in found))
            arrays = [
                pa.array(prefix, pa.decimal128(38, 0)),
                pa.array(depth, pa.int64()),
                pa.array([digest.hexdigest() for _, digest in found]),
            ]
            return pa.RecordBatch.from_arrays(arrays, [*_NODE, "ends_sha256"])

        found = []
        for batch in batches:
            for prefix, depth, ids in zip(*(batch.column(k).to_pylist() for k in (0, 1, 3))):
                if found and found[-1][0] == (prefix, depth):
                    found[-1][1].update(b"," + ids.encode())
                else:
                    found.append(((prefix, depth), hashlib.sha256(ids.encode())))
            if len(found) > 1:
                yield rows(found[:-1])
                del found[:-1]
        if found:
            yield rows(found)

    in_order = blocks.repartition(partitions(ends.sparkSession), *_NODE).sortWithinPartitions(
        *_NODE, "block"
    )
    return in_order.mapInArrow(digested, "prefix decimal(38,0), depth long, ends_sha256 string")


_SOLVED = (
    "prefix decimal(38,0), depth long, parent decimal(38,0), conv_id long, n_convs long, "
    "parent_conv_id long, n_children long, n_leaves long, saved_tokens long"
)


def _whole_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Cut a stream sorted by ``part`` into tables that hold whole parts."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        parts = batch.column("part")
        last = parts[-1]
        start = pc.index(parts, last).as_py()
        if start or (held and held[-1].column("part")[-1] != last):
            if held or start:
                yield pa.Table.from_batches([*held, batch.slice(0, start)])
            held = []
        held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)


def _solve_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Subtree totals of whole parts, whose rows arrive together."""
    for parts in _whole_parts(batches):
        columns = parts.drop(["part"]).to_pydict()
        place = {prefix: k for k, prefix in enumerate(columns["prefix"])}
        # The parent of a part's top is in a part of a higher level.
        parents = [place.get(parent, -1) for parent in columns["parent"]]
        n_children = columns["below_children"]
        for parent in parents:
            if parent >= 0:
                n_children[parent] += 1
        values = [
            (leaves if count else 1, below + (convs - 1) * words)
            for count, leaves, below, convs, words in zip(
                n_children,
                columns["below_leaves"],
                columns["below_saved"],
                columns["n_convs"],
                columns["words"],
            )
        ]
        totals = roll_up(parents, columns["turns_below"], values)
        ids = columns["conv_id"]
        kept = parts.select(["prefix", "depth", "parent", "conv_id", "n_convs"])
        found = {
            "parent_conv_id": [None if p < 0 else ids[p] for p in parents],
            "n_children": n_children,
            "n_leaves": [leaves for leaves, _ in totals],
            "saved_tokens": [saved for _, saved in totals],
        }
        for name, column in found.items():
            kept = kept.append_column(name, pa.array(column, pa.int64()))
        yield from kept.combine_chunks().to_batches()


def prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None, part_turns: int = 10_000
) -> DataFrame:
    """The trie of all beginnings of conversations, one row per node.

    ``turns`` needs conv_id, turn, role and text; other columns are left out. Turns follow
    their number, null first; those that share one follow a fixed order of their contents.
    Null role or text counts as empty, and rows without a conv_id are left out. A repeated row
    is a turn of its own. ``conversations`` may name further conversations by conv_id, which
    have no turns.

    A node at depth d stands for one sequence of first d turns, the root (d = 0) for none. Its
    members are the conversations that start with it. Columns:

    - conv_id (smallest member) and depth, which together identify the node;
    - parent_conv_id, the parent's conv_id (null for the root);
    - n_convs (members), n_children, n_leaves (nodes without children in the subtree, which
      includes its top);
    - saved_tokens: words that need no second processing if each node is processed once,
      summed over the subtree;
    - ends_sha256: SHA-256 of the comma-joined ascending ids of the members that end here.

    The tree is first split where the number of members' turns below a node passes a power of
    ``part_turns``. A part thus has up to that many nodes a level of depth, however many
    children a node has. Parts are solved in parallel by ``roll_up``, lower ones first, and
    each hands its totals to the node it hangs on. No conversations give an empty table.
    """
    paths = _paths(turns)
    zero = F.lit(0).cast("decimal(38,0)")
    ends = paths.groupBy("conv_id").agg(
        F.max("depth").alias("depth"), F.max_by("prefix", "depth").alias("prefix")
    )
    if conversations is not None:
        named = conversations.select(F.col("conv_id").cast("long")).where("conv_id IS NOT NULL")
        ends = named.distinct().join(ends, "conv_id", "full")
    ends = stage(
        ends.select(
            "conv_id",
            F.coalesce("depth", F.lit(0)).alias("depth"),
            F.coalesce("prefix", zero).alias("prefix"),
        ),
        "conversation-ends",
    )

    members = paths.join(ends.select("conv_id", F.col("depth").alias("n_turns")), "conv_id")
    nodes = members.groupBy(*_NODE).agg(
        F.min("conv_id").alias("conv_id"),
        F.count(F.lit(1)).alias("n_convs"),
        F.max("words").alias("words"),
        F.max(F.col("prefix") - F.col("own")).cast("decimal(38,0)").alias("parent"),
        F.sum(F.col("n_turns") - F.col("depth") + 1).alias("turns_below"),
    )
    root = ends.agg(
        zero.alias("prefix"),
        F.lit(0).cast("long").alias("depth"),
        F.min("conv_id").alias("conv_id"),
        F.count(F.lit(1)).alias("n_convs"),
        F.lit(0).cast("long").alias("words"),
        F.lit(None).cast("decimal(38,0)").alias("parent"),
        F.sum(F.col("depth") + 1).alias("turns_below"),
    ).where("n_convs > 0")
    level = F.floor(F.log("turns_below") / F.log(F.lit(part_turns))).cast("int")
    nodes = stage(nodes.unionByName(root).withColumn("level", level), "trie-nodes")

    # A part is named after its top, the first node of its level on every path through it.
    upper = stage(nodes.where("level > 0").select(*_NODE, "level", "conv_id"), "upper-nodes")
    everywhere = paths.select("conv_id", *_NODE).unionByName(
        ends.select("conv_id", zero.alias("prefix"), F.lit(0).cast("long").alias("depth"))
    )
    parts = (
        lookup(everywhere, upper.drop("conv_id"), _NODE, "left")
        .groupBy("conv_id", F.coalesce("level", F.lit(0)).alias("level"))
        .agg(F.min_by("prefix", "depth").alias("part"))
    )
    nodes = stage(nodes.join(parts, ["conv_id", "level"]), "trie-parts")

    solved: list[DataFrame] = []
    below = None
    top_level = nodes.agg(F.max("level")).first()[0]
    for level in range((top_level or 0) + 1):
        rows = nodes.where(F.col("level") == level).drop("level")
        if below is None:
            nothing = F.lit(0).cast("long")
            rows = rows.select(
                "*", *(nothing.alias(f"below_{name}") for name in ("children", "leaves", "saved"))
            )
        else:
            rows = rows.join(below, _NODE, "left").fillna(0, below.columns[2:])
        rows = rows.repartition(partitions(rows.sparkSession), "part")
        rows = rows.sortWithinPartitions("part")
        done = stage(rows.mapInArrow(_solve_parts, _SOLVED), "solved-parts")
        solved.append(done)
        # Only tops lack a parent within their part. A node can have tops of several levels
        # below it, so all that is solved counts for the next one.
        tops = [part.where("parent_conv_id IS NULL AND parent IS NOT NULL") for part in solved]
        below = _union(tops).groupBy(
            F.col("parent").alias("prefix"), (F.col("depth") - 1).alias("depth")
        ).agg(
            F.count(F.lit(1)).alias("below_children"),
            F.sum("n_leaves").alias("below_leaves"),
            F.sum("saved_tokens").alias("below_saved"),
        )

    above = upper.select(
        F.col("prefix").alias("parent"),
        (F.col("depth") + 1).alias("depth"),
        F.col("conv_id").alias("upper_conv_id"),
    )
    no_ends = F.sha2(F.lit("").cast("binary"), 256)
    return (
        lookup(_union(solved), above, ["parent", "depth"], "left")
        .join(_member_digests(ends), _NODE, "left")
        .select(
            "conv_id",
            "depth",
            F.coalesce("parent_conv_id", "upper_conv_id").alias("parent_conv_id"),
            "n_convs",
            "n_children",
            "n_leaves",
            "saved_tokens",
            F.coalesce("ends_sha256", no_ends).alias("ends_sha256"),
        )
    )


def _union(frames: list[DataFrame]) -> DataFrame:
    first, *others = frames
    for other in others:
        first = first.unionByName(other)
    return first
