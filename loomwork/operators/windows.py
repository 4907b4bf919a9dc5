"""Window calculations: ranks, running figures, frame sums, lag and lead.

Running figures use a skew-safe prefix sum instead of one window over a whole group.
Rows are cut into buckets that follow the sort order (quantile ranges of an id, or a
time slice). Each bucket's total is computed with a partial aggregation, the totals
of earlier buckets are accumulated over that small table, and every bucket then
starts from a carry row holding those earlier totals. The final window is partitioned
by (group, bucket), so neither a global order nor one large group is ever gathered in
a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _list(x: str | Sequence[str] | None) -> list[str]:
    if x is None:
        return []
    return [x] if isinstance(x, str) else list(x)


def quantile_bucket(df: DataFrame, col: str, buckets: int, rel_error: float = 0.001) -> Column:
    """A monotone bucket number for ``col``, from approximate quantile cut points.

    Runs one pass over the single column to find at most ``buckets - 1`` cut points
    (a bounded list), then numbers values by a balanced comparison tree, a pure
    expression that stays in generated code. NULL sorts first, as in an ascending
    order, so it gets bucket -1.
    """
    probs = [i / buckets for i in range(1, buckets)]
    cuts = sorted(set(df.approxQuantile(col, probs, rel_error))) if buckets > 1 else []
    c = F.col(col)

    def tree(lo: int, hi: int) -> Column:
        # Bucket index for values between cuts[lo - 1] and cuts[hi] (exclusive ends).
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(c < F.lit(cuts[mid]), tree(lo, mid)).otherwise(tree(mid + 1, hi))

    if not cuts:
        return F.when(c.isNull(), F.lit(-1)).otherwise(F.lit(0))
    return F.when(c.isNull(), F.lit(-1)).otherwise(tree(0, len(cuts)))


def running_totals(
    df: DataFrame,
    keys: str | Sequence[str] | None,
    order: Sequence[Column | str],
    value: str,
    bucket: Column | None,
    sum_col: str = "running_sum",
    count_col: str | None = None,
    reverse: bool = False,
) -> DataFrame:
    """Add the running sum (and optionally the running count of non-NULL values).

    The frame runs from the first row of the group, in ``order``, to the current row;
    with ``reverse`` it runs from the current row to the last. NULL values are skipped;
    the sum is NULL until the first non-NULL value. ``bucket`` must not decrease along
    ``order`` (for instance a quantile bucket of the first order column). Without one, each
    group is summed in one piece, which is cheaper where every group fits in a task.
    """
    keys = _list(keys)
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    if reverse:
        order_cols = [o.desc_nulls_last() for o in order_cols]
    v = F.col(value)
    if bucket is None:
        upto = (
            Window.partitionBy(*keys)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        counted = {count_col: F.count(v).over(upto)} if count_col else {}
        return df.withColumns({sum_col: F.sum(v).over(upto)} | counted)
    tagged = df.withColumn("_w_bucket", bucket)

    # Per-(group, bucket) totals; a tiny table after partial aggregation.
    totals = tagged.groupBy(*keys, "_w_bucket").agg(
        F.sum(v).alias("_w_bsum"), F.count(v).alias("_w_bcnt")
    )
    border = F.col("_w_bucket").desc() if reverse else F.col("_w_bucket").asc()
    before = (
        Window.partitionBy(*keys).orderBy(border).rowsBetween(Window.unboundedPreceding, -1)
    )
    carries = totals.select(
        *keys,
        "_w_bucket",
        F.sum("_w_bsum").over(before).alias("_w_carry_sum"),
        F.coalesce(F.sum("_w_bcnt").over(before), F.lit(0)).alias("_w_carry_cnt"),
    )

    # Carry rows sort before the data rows of their bucket and hold the earlier totals.
    data_cols = df.columns
    data = tagged.select(
        *data_cols,
        "_w_bucket",
        F.lit(False).alias("_w_carry"),
        v.alias("_w_v"),
        F.when(v.isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("long").alias("_w_c"),
    )
    carry = carries.select(
        *[F.lit(None).cast(df.schema[c].dataType).alias(c) for c in data_cols if c not in keys],
        *keys,
        "_w_bucket",
        F.lit(True).alias("_w_carry"),
        F.col("_w_carry_sum").alias("_w_v"),
        F.col("_w_carry_cnt").cast("long").alias("_w_c"),
    )
    both = data.unionByName(carry)
    w = (
        Window.partitionBy(*keys, "_w_bucket")
        .orderBy(F.col("_w_carry").desc(), *order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    out = both.select(
        *data_cols,
        "_w_carry",
        F.sum("_w_v").over(w).alias(sum_col),
        F.sum("_w_c").over(w).alias("_w_rc"),
    ).where(~F.col("_w_carry"))
    cols = [*data_cols, sum_col]
    if count_col:
        out = out.withColumn(count_col, F.col("_w_rc"))
        cols.append(count_col)
    return out.select(*cols)


def frame_sum(
    df: DataFrame,
    keys: str | Sequence[str],
    order: Sequence[str],
    value: str,
    start: int,
    end: int,
    out: str,
) -> DataFrame:
    """Sum of ``value`` over a bounded row frame ``[start, end]`` around each row."""
    w = Window.partitionBy(*_list(keys)).orderBy(*order).rowsBetween(start, end)
    return df.withColumn(out, F.sum(value).over(w))


def group_total(df: DataFrame, keys: str | Sequence[str], value: str, out: str) -> DataFrame:
    """Each row with the total of its group.

    Computed as an aggregate joined back on the (NULL-safe) group key rather than as an
    unordered window, so the large side is aggregated with map-side combining.
    """
    keys = _list(keys)
    names = [f"_key{i}" for i in range(len(keys))]
    totals = df.groupBy(*[F.col(k).alias(n) for k, n in zip(keys, names)]).agg(
        F.sum(value).alias(out)
    )
    cond = [df[k].eqNullSafe(totals[n]) for k, n in zip(keys, names)]
    return df.join(totals, cond, "left").select(df["*"], totals[out])


def shifted_value(
    df: DataFrame,
    keys: str | Sequence[str],
    order: Sequence[str],
    value: str,
    offset: int,
    default,
    out: str,
) -> DataFrame:
    """``lag`` (offset > 0) or ``lead`` (offset < 0) of ``value`` within each group.

    The default fills rows with no neighbour; a neighbour whose value is NULL gives NULL.
    """
    w = Window.partitionBy(*_list(keys)).orderBy(*order)
    dtype = df.schema[value].dataType
    if offset >= 0:
        shifted = F.lag(value, offset, default).over(w)
    else:
        shifted = F.lead(value, -offset, default).over(w)
    return df.withColumn(out, shifted.cast(dtype))


def top_ranked(
    df: DataFrame,
    keys: str | Sequence[str],
    order: Sequence[Column],
    k: int = 1,
    rank_col: str | None = None,
) -> DataFrame:
    """Rows ranked at most ``k`` within each group, ties kept (``rank``, not ``row_number``).

    Spark plans the filter as a window group limit, so each task keeps only candidate
    rows before the exchange.
    """
    w = Window.partitionBy(*_list(keys)).orderBy(*order)
    name = rank_col or "_rank"
    ranked = df.withColumn(name, F.rank().over(w)).where(F.col(name) <= k)
    return ranked if rank_col else ranked.drop(name)


def default_buckets(df: DataFrame, floor: int = 8) -> int:
    """Bucket count for skew-safe windows: the session's shuffle partition count."""
    try:
        n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    except (TypeError, ValueError):
        n = 200
    return max(floor, n)


def neighbor_value(
    df: DataFrame,
    keys: str | Sequence[str] | None,
    order: str,
    value: str,
    bucket: Column,
    previous: bool = True,
    out: str = "neighbor",
    exists_col: str = "_has_neighbor",
) -> DataFrame:
    """The value of the previous (or next) row of each group, skew-safe.

    ``order`` must be unique within a group and ``bucket`` must not decrease along it.
    Rows are windowed per (group, bucket); the first (last) row of a bucket takes its
    neighbour from a carry row holding the last (first) row of the nearest non-empty
    earlier (later) bucket, found over the small table of bucket ends. Adds ``out``
    (NULL when the neighbour is missing or its value is NULL) and ``exists_col``.
    """
    keys = _list(keys)
    v, o = F.col(value), F.col(order)
    tagged = df.withColumn("_w_bucket", bucket)
    pick = F.max_by if previous else F.min_by
    ends = tagged.groupBy(*keys, "_w_bucket").agg(pick(v, o).alias("_w_end_v"))
    bw = Window.partitionBy(*keys).orderBy("_w_bucket")
    shift = F.lag if previous else F.lead
    carries = ends.select(
        *keys,
        "_w_bucket",
        shift("_w_end_v", 1).over(bw).alias("_w_cv"),
        shift(F.lit(True), 1, False).over(bw).alias("_w_ch"),
    )
    data_cols = df.columns
    data = tagged.select(
        *data_cols, "_w_bucket", F.lit(False).alias("_w_carry"), v.alias("_w_v"), F.lit(True).alias("_w_h")
    )
    carry = carries.select(
        *[F.lit(None).cast(df.schema[c].dataType).alias(c) for c in data_cols if c not in keys],
        *keys,
        "_w_bucket",
        F.lit(True).alias("_w_carry"),
        F.col("_w_cv").cast(df.schema[value].dataType).alias("_w_v"),
        F.col("_w_ch").alias("_w_h"),
    )
    # The carry row sorts first when looking back and last when looking ahead.
    carry_pos = F.col("_w_carry").desc() if previous else F.col("_w_carry").asc()
    w = Window.partitionBy(*keys, "_w_bucket").orderBy(carry_pos, o)
    out_rows = data.unionByName(carry).select(
        *data_cols,
        "_w_carry",
        shift("_w_v", 1).over(w).alias(out),
        F.coalesce(shift("_w_h", 1).over(w), F.lit(False)).alias(exists_col),
    )
    return out_rows.where(~F.col("_w_carry")).drop("_w_carry")


def expand_copies(
    df: DataFrame,
    count_col: str,
    index_col: str = "_copy",
    chunk: int = 100_000,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """One row per copy: each row is repeated ``count_col`` times with ``index_col``
    numbering the copies 1..count.

    Rows are first cut into chunks of at most ``chunk`` copies. The chunks are
    hash-distributed (by ``spread_by`` and the chunk number) and expanded there, so one
    huge group of copies is generated by many tasks.
    """
    c = F.col(count_col).cast("long")
    one = F.lit(1).cast("long")
    size = F.lit(chunk).cast("long")
    chunks = df.where(c > 0).select(
        "*", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((c - one) / size))).alias("_chunk")
    ).repartition(*[F.col(k) for k in spread_by], F.col("_chunk"))
    first = F.col("_chunk") * size + one
    last = F.least(c, (F.col("_chunk") + one) * size)
    return chunks.select(*df.columns, F.explode(F.sequence(first, last)).alias(index_col))


def with_row_buckets(
    df: DataFrame, key: str, ts: str, bucket_rows: int, out: str = "_time_bucket"
) -> DataFrame:
    """Add a bucket number that follows ``ts`` within each key and changes about every
    ``bucket_rows`` rows, for skew-safe windows.

    Keys with at most ``bucket_rows`` rows aren't cut and get bucket 0. Only the rows of
    larger keys are counted per hour; the running count decides each hour's bucket, from 1
    on, so an hour is never cut. A NULL ``ts`` sorts first.

    Both tables that are broadcast have about one row per ``bucket_rows`` rows of ``df`` at
    most, and none unless some key is that large.
    """
    hour = F.coalesce(F.floor(F.unix_micros(F.col(ts)) / F.lit(3_600_000_000)), F.lit(-(10**10)))
    large = df.groupBy(key).agg(F.count(F.lit(1)).alias("_w_rows")).where(F.col("_w_rows") > bucket_rows)
    before = Window.partitionBy(key).orderBy("_w_hour").rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.coalesce(F.sum("_w_rows").over(before), F.lit(0))
    buckets = (
        df.join(F.broadcast(large.select(key)), key, "left_semi")
        .groupBy(key, hour.alias("_w_hour"))
        .agg(F.count(F.lit(1)).alias("_w_rows"))
        .select(F.col(key).alias("_w_key"), "_w_hour", (F.floor(earlier / bucket_rows) + 1).cast("int").alias(out))
        .groupBy("_w_key", out)
        .agg(F.min("_w_hour").alias("_w_from"), F.max("_w_hour").alias("_w_to"))
    )
    held = (F.col(key) == F.col("_w_key")) & hour.between(F.col("_w_from"), F.col("_w_to"))
    return df.join(F.broadcast(buckets), held, "left").select(
        *df.columns, F.coalesce(out, F.lit(0)).alias(out)
    )


def group_medians(df: DataFrame, key: str, value: str) -> DataFrame:
    """Exact medians of a positive decimal: ``key, rows, twice_median``.

    ``twice_median`` is the sum of the two middle values (the middle one twice when the
    number of rows is odd). Equal values are counted first; the running counts are taken
    in buckets of eight to every doubling of the value, so no task sorts a whole group.
    """
    counts = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))
    bucket = F.floor(F.log2(F.col(value).cast("double")) * 8)
    upto = running_totals(counts, key, [value], "_n", bucket, sum_col="_upto")
    rows = counts.groupBy(key).agg(F.sum("_n").alias("rows"))

    def holds(rank: Column) -> Column:
        return ((F.col("_upto") - F.col("_n") < rank) & (rank <= F.col("_upto"))).cast("int")

    times = holds(F.shiftright(F.col("rows") + 1, 1)) + holds(F.shiftright("rows", 1) + 1)
    return (
        upto.join(rows, key)
        .withColumn("_times", times)
        .where("_times > 0")
        .groupBy(key, "rows")
        .agg(F.sum(F.col(value) * F.col("_times")).alias("twice_median"))
    )


def with_group_medians(df: DataFrame, key: str, value: str) -> DataFrame:
    """Each row with the figures of ``group_medians`` for its group: ``rows, twice_median``.

    Rows are dealt out once and a group is ranked in one piece, which is cheaper than a join
    with the medians where every group fits in a task.
    """
    ranks = Window.partitionBy(key).orderBy(value)
    group = ranks.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = df.withColumns({"_rank": F.row_number().over(ranks), "rows": F.count(F.lit(1)).over(group)})
    lower = (F.col("_rank") == F.shiftright(F.col("rows") + 1, 1)).cast("int")
    upper = (F.col("_rank") == F.shiftright("rows", 1) + 1).cast("int")
    middle = F.col(value) * (lower + upper)
    return ranked.withColumn("twice_median", F.sum(middle).over(group)).drop("_rank")
