"""Streaming jobs that deduplicate redelivered reports so that each is processed exactly once."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    floor,
    hour,
    isnotnull,
    isnull,
    lead,
    lit,
    make_dt_interval,
    unix_date,
    when,
)
from pyspark.sql.types import StructType

from daypanel.columns import GEOGRAPHY_COLUMNS, READING_COLUMNS, READING_KEY, TARGET
from daypanel.concurrency import run_concurrently
from daypanel.functions.dates import to_calendar_date, month_number, epoch_week
from daypanel.functions.nulls import all_not_null
from daypanel.operators.geography import add_geography
from daypanel.sources.revised import RevisedTable
from daypanel.sources.storage import materialize
from daypanel.streaming.base import FEED, StreamJob


class DeduplicatingJob(StreamJob):
    """Base job that detects redeliveries using a state table of previously seen report IDs.

    Duplicates share the same ``received_at``, so a batch reads only the weekly state partitions it
    has rows for. The state table is written last and acts as the batch's commit marker.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.seen = self.table("seen", epoch_week("received_at"), FEED[:2])

    @abstractmethod
    def take(self, reports_df: DataFrame, batch_id: int, scratch_dir: str) -> None:
        """Process a deduplicated batch of reports with ``n_deliveries`` and ``is_new`` columns."""

    def apply(self, batch_df: DataFrame, batch_id: int, scratch_dir: str) -> None:
        if self.seen.has_batch(batch_id):
            return
        seen_df = self.seen.read(self.seen.partitions_of(batch_df))
        reports_df = (
            batch_df.groupBy(*batch_df.columns)
            .agg(count("*").alias("n_deliveries"))
            .join(
                seen_df.select("report_id", lit(False).alias("is_new")),
                "report_id",
                "left",
            )
            .fillna({"is_new": True})
        )
        reports_df = materialize(reports_df, scratch_dir)
        self.take(reports_df, batch_id, scratch_dir)
        self.seen.append(
            reports_df.filter("is_new").select("report_id", "received_at"), batch_id
        )


class CleanReadingsJob(DeduplicatingJob):
    """Appends each valid report to ``readings``, once per matching station reference row.

    Each rejected report is written once to the ``set_aside`` quarantine table, with the reason.
    """

    def __init__(self, spark: SparkSession, output: str, geography_df: DataFrame):
        super().__init__(spark, output)
        self.entries = geography_df.drop("is_capital")
        feed_fields = [
            FEED[name] for name in ("report_id", "received_at", *READING_COLUMNS)
        ]
        schema = StructType(
            feed_fields + [geography_df.schema[name] for name in GEOGRAPHY_COLUMNS]
        )
        month = month_number("received_at")
        self.readings = self.table("readings", month, schema)
        self.set_aside = self.table(
            "set_aside", month, f"{FEED.toDDL()}, reason string"
        )

    def take(self, reports_df: DataFrame, batch_id: int, scratch_dir: str) -> None:
        reason = (
            when(col("withdrawn"), "withdrawn")
            .when(isnull(TARGET), "no_target")
            .when(isnull("iso3"), "no_register_entry")
        )
        enriched_df = add_geography(
            reports_df.filter("is_new").select(*FEED.names), self.entries, "left"
        )
        valid_df = enriched_df.filter(reason.isNull()).drop("withdrawn")
        rejected_df = enriched_df.filter(reason.isNotNull()).select(
            *FEED.names, reason.alias("reason")
        )
        run_concurrently(
            self.spark,
            lambda: self.readings.append(valid_df, batch_id),
            lambda: self.set_aside.append(rejected_df.distinct(), batch_id),
        )

    def result(self) -> DataFrame:
        return self.readings.read()


class DeliveryMetricsJob(DeduplicatingJob):
    """Tracks feed volume, redeliveries, missing values and late arrivals per received day.

    Intermediate counts are stored by day and station, so the distinct station count is exact.
    """

    COUNTS = ("n_rows", "n_reports", "n_withdrawn", "n_no_target", "n_no_key", "n_late")

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        counts_ddl = ", ".join(f"{name} long" for name in self.COUNTS)
        self.by_station = self.table(
            "by_station",
            epoch_week("received_day"),
            f"received_day date, station_id string, {counts_ddl}",
        )
        self.daily = self.table(
            "daily", None, f"received_day date, {counts_ddl}, n_stations long"
        )

    def take(self, reports_df: DataFrame, batch_id: int, scratch_dir: str) -> None:
        is_new = col("is_new")
        is_withdrawn = col("withdrawn")
        received_day = to_calendar_date("received_at")
        count_exprs = (
            col("n_deliveries"),
            is_new,
            is_new & is_withdrawn,
            is_new & ~is_withdrawn & isnull(TARGET),
            is_new & ~all_not_null(*READING_KEY),
            is_new
            & isnotnull("date")
            & (datediff(received_day, to_calendar_date()) > 1),
        )
        increments_df = reports_df.select(
            received_day.alias("received_day"),
            "station_id",
            *(
                expr.cast("long").alias(name)
                for name, expr in zip(self.COUNTS, count_exprs)
            ),
        )
        sum_exprs = [F.sum(name).alias(name) for name in self.COUNTS]
        weeks = self.by_station.partitions_of(increments_df)
        if not self.by_station.has_batch(batch_id):
            grouped = (
                self.by_station.read(weeks)
                .union(increments_df)
                .groupBy("received_day", "station_id")
            )
            self.by_station.replace(
                self.by_station.clustered(grouped.agg(*sum_exprs)), weeks, batch_id
            )

        by_day = self.by_station.read(weeks).groupBy("received_day")
        by_day = materialize(
            by_day.agg(*sum_exprs, count("*").alias("n_stations")), scratch_dir
        )
        self.daily.swap(by_day.select("received_day"), by_day)

    def result(self) -> DataFrame:
        return self.daily.read()


def merge_sessions(sessions_df: DataFrame, gap_hours: int) -> DataFrame:
    """Merge each station's sessions that overlap or are at most ``gap_hours`` apart."""
    window = Window.partitionBy("station_id").orderBy("first_received", "last_received")
    max_previous_end = F.max("last_received").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    max_gap = make_dt_interval(hours=lit(gap_hours))
    gap_to_next = lead("first_received").over(window) - col("last_received")
    return (
        sessions_df.withColumn(
            "after_silence", col("first_received") - max_previous_end > max_gap
        )
        .withColumn("spell", count_if("after_silence").over(window))
        .groupBy("station_id", "spell")
        .agg(
            F.min("first_received").alias("first_received"),
            F.max("last_received").alias("last_received"),
            F.sum("n_reports").alias("n_reports"),
        )
        .drop("spell")
        .withColumn("silent_seconds", gap_to_next.cast("long"))
    )


class StationSessionsJob(DeduplicatingJob):
    """Sessionizes each station's reports and tracks the inactivity gaps between sessions.

    Reports in the same time slot of ``gap_hours`` always share a session, so each batch is
    pre-aggregated to one partial session per station and slot. This keeps window partitions small
    even for high-volume stations. A batch reads only the buckets of its own stations and writes
    only the sessions that changed.
    """

    def __init__(self, spark: SparkSession, output: str, gap_hours: int = 48):
        super().__init__(spark, output)
        self.silence_hours = gap_hours
        self.spells = RevisedTable(
            spark,
            f"{output}/spells",
            ["station_id", "first_received"],
            self.station_bucket(),
            "station_id string, first_received timestamp_ntz, last_received timestamp_ntz,"
            " n_reports long, silent_seconds long",
        )

    def take(self, reports_df: DataFrame, batch_id: int, scratch_dir: str) -> None:
        if self.spells.changes.has_batch(batch_id):
            return
        epoch_hour = unix_date(to_calendar_date("received_at")) * 24 + hour(
            "received_at"
        )
        new_df = reports_df.filter("is_new")
        partial_sessions_df = new_df.groupBy(
            "station_id", floor(epoch_hour / self.silence_hours).alias("slot")
        ).agg(
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
            count("*").alias("n_reports"),
        )
        stations_df = materialize(new_df.select("station_id").distinct(), scratch_dir)
        existing_df = materialize(self.spells.read(matching=stations_df), scratch_dir)
        combined_df = existing_df.drop("silent_seconds").union(
            partial_sessions_df.drop("slot")
        )
        merged_df = materialize(
            merge_sessions(combined_df, self.silence_hours), scratch_dir
        )
        superseded_df = existing_df.join(merged_df, self.spells.key, "anti")
        self.spells.revise(merged_df.subtract(existing_df), superseded_df, batch_id)

    def result(self) -> DataFrame:
        return self.spells.read()
