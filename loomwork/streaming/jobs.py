"""Streaming jobs. Each ``start_*`` function builds and starts a query over a file
stream source; each ``*_result`` function reads what the sink holds."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from loomwork.functions.parsing import (
    amount_value,
    plausible_temperature,
    round_money,
    strict_date,
    strip_space,
)
from loomwork.operators.ledger import signed_amount
from loomwork.session import path_kind
from loomwork.sources.incremental import earliest_batch_rows, latest_per_key

LATE_AFTER = "2 hours"


def file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files: int | None = None,
    file_filter: str | None = None,
) -> DataFrame:
    """A stream over Parquet files arriving in the folder ``path``, optionally only
    those whose name matches the glob ``file_filter``."""
    reader = spark.readStream.schema(schema)
    if file_filter:
        reader = reader.option("pathGlobFilter", file_filter)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def changelog_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` sink writing each micro-batch's changed rows to
    ``<path>/batch_id=<id>``. Overwriting by batch id makes a replayed batch (after a
    restart) replace its own output."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def read_changelog(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """Current value per key: the row from the latest batch that changed it."""
    log = spark.read.parquet(path)
    return latest_per_key(log, keys, "batch_id").drop("batch_id")


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish and surface its failure."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")


def _start(df: DataFrame, mode: str, checkpoint: str, sink: str, changelog: bool, available_now: bool):
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    if changelog:
        return w.foreachBatch(changelog_writer(sink)).start()
    return w.format("parquet").option("path", sink).start()


# ------------------------------------------------------------------ net balance


def net_balance_stream(src: DataFrame) -> DataFrame:
    """Running signed net balance per customer (exact sums, rounded on output)."""
    signed = signed_amount("txn_type", amount_value("amount"))
    return src.groupBy("customer_no").agg(F.sum(signed).alias("_sum")).select(
        "customer_no", round_money("_sum").alias("total_bal")
    )


def start_net_balance(src: DataFrame, checkpoint: str, sink: str, available_now: bool = True):
    """Emit changed balances each micro-batch (update mode) to a changelog sink."""
    return _start(net_balance_stream(src), "update", checkpoint, sink, True, available_now)


def net_balance_result(spark: SparkSession, sink: str) -> DataFrame:
    return read_changelog(spark, sink, ["customer_no"])


# ------------------------------------------------------------------ ledger de-duplication


def earlier_batches(
    batch: DataFrame, sink: str, batch_id: int, within: str
) -> DataFrame | None:
    """What other micro-batches wrote to ``sink``, limited to the range of the column
    ``within`` in this one (and NULL), so only matching row groups are read."""
    spark = batch.sparkSession
    if path_kind(spark, sink) is None:
        return None
    low, high = batch.agg(F.min(within), F.max(within)).first()
    c = F.col(within)
    return spark.read.schema(batch.schema.add("batch_id", "long")).parquet(sink).where(
        (F.col("batch_id") != batch_id) & (c.isNull() | c.between(F.lit(low), F.lit(high)))
    )


def batches_result(spark: SparkSession, sink: str) -> DataFrame:
    """All rows of a sink written by micro-batch."""
    return spark.read.parquet(sink).drop("batch_id")


def _start_batches(src: DataFrame, write, checkpoint: str, available_now: bool) -> StreamingQuery:
    w = src.writeStream.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.foreachBatch(write).start()


def dedupe_writer(sink: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` sink that adds ledger rows whose (txn_id, posted_at) is new.

    What has been written is the memory, so a re-send is recognised however late it
    comes, and no row is dropped for coming late."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.dropDuplicates(["txn_id", "posted_at"])
        known = earlier_batches(batch, sink, batch_id, "posted_at")
        if known is not None:
            seen = known.select(F.col("txn_id").alias("_id"), F.col("posted_at").alias("_at"))
            same = F.col("txn_id").eqNullSafe(F.col("_id")) & F.col("posted_at").eqNullSafe(F.col("_at"))
            rows = rows.join(seen, same, "left_anti")
        changelog_writer(sink)(rows, batch_id)

    return write


def start_txn_dedupe(src: DataFrame, checkpoint: str, sink: str, available_now: bool = True):
    """Write distinct ledger rows, each micro-batch under its own id (exactly once)."""
    return _start_batches(src, dedupe_writer(sink), checkpoint, available_now)


# ------------------------------------------------------------------ request status counts


def status_counts_stream(src: DataFrame, resend_horizon: str | None = None) -> DataFrame:
    """Distinct request ids per normalised status (re-sent ids dropped first).

    By default every id seen is remembered, which is exact whatever the arrival order
    but keeps state for every id. With ``resend_horizon`` (for instance "30 days"),
    re-sends are assumed to arrive within that span of the newest request day seen:
    ids are de-duplicated within a watermark on the request day and forgotten after
    it, which bounds the state; requests without a valid day are always remembered.
    """
    if resend_horizon is None:
        once = src.dropDuplicates(["id"])
    else:
        dated = src.withColumn("_day", F.to_timestamp(strict_date("req_date", "yyyy-MM-dd")))
        bounded = (
            dated.where(F.col("_day").isNotNull())
            .withWatermark("_day", resend_horizon)
            .dropDuplicatesWithinWatermark(["id"])
        )
        undated = dated.where(F.col("_day").isNull()).dropDuplicates(["id"])
        once = bounded.unionByName(undated).drop("_day")
    return once.groupBy(F.lower(strip_space("status")).alias("status")).agg(
        F.count(F.lit(1)).alias("requests")
    )


def start_request_status_counts(
    src: DataFrame,
    checkpoint: str,
    sink: str,
    available_now: bool = True,
    resend_horizon: str | None = None,
):
    return _start(status_counts_stream(src, resend_horizon), "update", checkpoint, sink, True, available_now)


def request_status_result(spark: SparkSession, sink: str) -> DataFrame:
    return read_changelog(spark, sink, ["status"])


# ------------------------------------------------------------------ hourly fever figures


def fever_hourly_writer(sink: str, late_after: str = LATE_AFTER) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` sink with, per hospital and UTC clock hour, the distinct on-time
    readings and the peak plausible temperature.

    A reading received more than ``late_after`` after it was taken is late and left out.
    The others are kept under ``<sink>/readings``, and every hour that a micro-batch
    touches is computed anew from them, so files may arrive in any order."""

    def write(batch: DataFrame, batch_id: int) -> None:
        on_time = batch.where(
            F.col("received_at") <= F.col("date_time") + F.expr(f"INTERVAL {late_after}")
        ).select("reading_id", "hospital_code", "date_time", "temperature",
                 F.window("date_time", "1 hour")["start"].alias("window_start"))
        kept = f"{sink}/readings"
        changelog_writer(kept)(on_time, batch_id)
        spark = batch.sparkSession
        fresh = spark.read.schema(on_time.schema).parquet(f"{kept}/batch_id={batch_id}")
        known = earlier_batches(fresh, kept, batch_id, "window_start")
        touched = fresh.select(F.col("hospital_code").alias("_code"), F.col("window_start").alias("_start"))
        same = F.col("hospital_code").eqNullSafe(F.col("_code")) & (F.col("window_start") == F.col("_start"))
        hours = (
            fresh.unionByName(known.drop("batch_id").join(touched.distinct(), same, "left_semi"))
            .distinct()
            .groupBy("hospital_code", "window_start")
            .agg(
                F.count(F.lit(1)).alias("readings"),
                F.max(plausible_temperature("temperature")).alias("max_temp"),
            )
        )
        changelog_writer(f"{sink}/hours")(hours, batch_id)

    return write


def start_fever_hourly(src: DataFrame, checkpoint: str, sink: str, available_now: bool = True):
    return _start_batches(src, fever_hourly_writer(sink), checkpoint, available_now)


def fever_hourly_result(spark: SparkSession, sink: str) -> DataFrame:
    return read_changelog(spark, f"{sink}/hours", ["hospital_code", "window_start"])


# ------------------------------------------------------------------ hospital report ingest

REPORT_KEYS = ("hospital_code", "report_date")


def hospital_ingest_writer(sink: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` sink that adds, per hospital and day, the rows of its lowest extract.

    Rows of that extract may arrive in several micro-batches. Rows of a higher extract than
    the lowest one known so far are left out."""

    def write(batch: DataFrame, batch_id: int) -> None:
        keys = [F.col(k).alias(f"_{k}") for k in REPORT_KEYS]
        known = earlier_batches(batch, sink, batch_id, "report_date")
        firsts = batch.select(*keys, "extract_batch")
        if known is not None:
            firsts = firsts.unionByName(known.select(*keys, "extract_batch"))
        firsts = firsts.groupBy(*[f"_{k}" for k in REPORT_KEYS]).agg(F.min("extract_batch").alias("_first"))
        same = F.col("extract_batch").eqNullSafe(F.col("_first"))
        for k in REPORT_KEYS:
            same &= F.col(k).eqNullSafe(F.col(f"_{k}"))
        changelog_writer(sink)(batch.join(firsts, same, "left_semi"), batch_id)

    return write


def start_hospital_ingest(src: DataFrame, checkpoint: str, sink: str, available_now: bool = True):
    """Write first-extract hospital reports, each micro-batch under its own id.

    Extracts may arrive in any order. The folder is only appended to, so a report that was
    written before a lower extract of its key arrived stays there; read the folder with
    ``hospital_ingest_result``, which leaves such reports out.
    """
    return _start_batches(src, hospital_ingest_writer(sink), checkpoint, available_now)


def hospital_ingest_result(spark: SparkSession, sink: str) -> DataFrame:
    """Per hospital and day, every row of the lowest extract that has arrived."""
    return earliest_batch_rows(batches_result(spark, sink), REPORT_KEYS, "extract_batch")
