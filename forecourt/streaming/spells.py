"""Sessionize each dealer's uploads by inactivity gap."""

import math
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, hour, lit

from forecourt.functions.periods import month_start, received_at
from forecourt.operators.joins import with_membership_flag
from forecourt.plans.base.sales import sum_columns
from forecourt.sources.inputs import Inputs
from forecourt.sources.store import Store, Table, Transaction, collect_distinct_months
from forecourt.sources.workspace import materialize
from forecourt.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream

# Partitioned by month received. Deduplicates uploads whose lines span several micro-batches.
SEEN_UPLOADS = Table(
    "seen_uploads",
    "dealer string, received_at timestamp_ntz, month_start date",
    by_month=True,
)
# Partitioned by month of the last upload, so sessions that ended long before a batch are not read or rewritten.
UPLOAD_SESSIONS = Table(
    "upload_spells",
    "dealer string, first_upload timestamp_ntz, last_upload timestamp_ntz, uploads bigint, lines bigint, "
    "month_start date",
    by_month=True,
)


def merge_sessions(sessions_df: DataFrame, gap_hours: int) -> DataFrame:
    """Merge each dealer's sessions that overlap or are at most ``gap_hours`` apart.

    Sessions that start in the same hour always merge. Pre-aggregating them in parallel limits the window's
    input to one row per dealer and hour, regardless of upload volume.
    """
    if gap_hours < 1:
        raise ValueError("gap_hours must be at least 1")
    session_aggs = [
        F.min("first_upload").alias("first_upload"),
        F.max("last_upload").alias("last_upload"),
        *sum_columns("uploads", "lines"),
    ]
    hour_keys = [
        col("first_upload").cast("date").alias("day"),
        hour("first_upload").alias("hour"),
    ]
    dealer_window = Window.partitionBy("dealer").orderBy("first_upload")
    previous_end = F.max("last_upload").over(
        dealer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = col("first_upload") > previous_end + lit(
        timedelta(hours=gap_hours)
    )
    return (
        sessions_df.groupBy("dealer", *hour_keys)
        .agg(*session_aggs)
        .withColumn("after_silence", is_new_session)
        .withColumn("spell", count_if("after_silence").over(dealer_window))
        .groupBy("dealer", "spell")
        .agg(*session_aggs)
        .drop("spell")
    )


def stream_upload_sessions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
    gap_hours: int = 360,
) -> DataFrame:
    """Track each dealer's upload sessions so that inactive feeds are detected promptly.

    A gap longer than ``gap_hours`` ends a session. A late-arriving upload can merge the sessions on either side.
    """

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        upload_keys = ["dealer", "received_at"]
        lines_df = batch_df.withColumnRenamed("dealernumber", "dealer").filter(
            col("dealer").isNotNull()
        )
        uploads_df = lines_df.groupBy("dealer", received_at()).agg(
            count("*").alias("lines")
        )
        uploads_df = materialize(
            uploads_df.select("*", month_start(col("received_at").cast("date"))), spark
        )
        batch_months = collect_distinct_months(uploads_df)
        if not batch_months:
            return
        uploads_df = with_membership_flag(
            uploads_df, "seen", txn.read(SEEN_UPLOADS, batch_months), upload_keys
        )
        new_sessions_df = uploads_df.select(
            "dealer",
            col("received_at").alias("first_upload"),
            col("received_at").alias("last_upload"),
            (~col("seen")).cast("bigint").alias("uploads"),
            "lines",
        )
        earliest_end = date.fromisoformat(min(batch_months)) - timedelta(
            days=math.ceil(gap_hours / 24)
        )
        affected_months = [
            month
            for month in txn.months(UPLOAD_SESSIONS)
            if month >= earliest_end.replace(day=1).isoformat()
        ]
        sessions_df = merge_sessions(
            txn.read(UPLOAD_SESSIONS, affected_months)
            .drop("month_start")
            .unionByName(new_sessions_df),
            gap_hours,
        )
        txn.replace(
            UPLOAD_SESSIONS,
            sessions_df.select("*", month_start(col("last_upload").cast("date"))),
            affected_months,
        )
        txn.append(SEEN_UPLOADS, uploads_df.filter(~col("seen")))

    store = Store(spark, output_dir)
    run_stream(Inputs(spark, input_dir), "sales_ledger", store, process_batch, pace)
    return store.read(UPLOAD_SESSIONS).drop("month_start")
