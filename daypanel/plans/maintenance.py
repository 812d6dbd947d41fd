"""Incremental maintenance of the station register, weather archive and feature tables.

Each job initializes its own table under ``output`` on the first run and writes only changes after
that. Input tables are never modified, an interrupted job leaves the previous version readable, and
reruns are idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, year

from daypanel.columns import READING_KEY, SERIES_KEY
from daypanel.concurrency import run_concurrently
from daypanel.operators import revisions
from daypanel.operators.daily import series_minima
from daypanel.sources import register_lines
from daypanel.sources.revised import RevisedTable
from daypanel.sources.storage import new_scratch_path, materialize, save_table
from daypanel.sources.tables import InputTables


def _mark_unchanged(df: DataFrame, change_id_col: str) -> DataFrame:
    return df.withColumns(
        {"origin": lit("kept"), change_id_col: lit(None).cast("long")}
    )


def _merge_changes(
    table: RevisedTable, changes: DataFrame, change_id_col: str
) -> DataFrame:
    """Merge the materialized ``changes`` (one row per key) and return the full table."""
    current = table.read(matching=changes.select(table.key))
    pending = materialize(
        revisions.pending_changes(current, changes, table.key, change_id_col)
    )
    table.revise(
        pending.filter("NOT withdrawn").select(current.columns),
        pending.filter("withdrawn"),
    )
    return table.read()


def _load_lines(lines: DataFrame, output: str) -> list[DataFrame]:
    parsed = register_lines.parse_lines(lines)
    return run_concurrently(
        lines.sparkSession,
        lambda: save_table(
            register_lines.get_accepted_changes(parsed), f"{output}/accepted"
        ),
        lambda: save_table(
            register_lines.get_rejected_lines(parsed), f"{output}/quarantine"
        ),
    )


def city_csv_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse raw register lines into ``accepted`` and ``quarantine``; return each line's status.

    Invalid lines are rejected as 'malformed', 'no_key', 'bad_number' or 'out_of_range' and saved
    with their file name and raw text so they can be corrected. Blank and header lines are skipped.
    """
    output = output or new_scratch_path(spark, "register-lines")
    accepted, rejected = _load_lines(InputTables(spark, data_dir).city_lines, output)
    return (
        accepted.withColumn("status", lit(register_lines.STATUS_ACCEPTED))
        .unionByName(
            rejected.selectExpr("line_id", "reason AS status"), allowMissingColumns=True
        )
        .select("line_id", "status", *register_lines.FIELDS)
    )


def city_register_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest accepted line for each series into the station register.

    Returns the full register, with each row marked 'kept', 'updated' or 'inserted'. An update
    replaces all rows of its series, so it also deduplicates that key.
    """
    output = output or new_scratch_path(spark, "register")
    tables = InputTables(spark, data_dir)
    register = RevisedTable(spark, f"{output}/register", SERIES_KEY)
    register.initialise(lambda: _mark_unchanged(tables.cities, "line_id"))
    accepted, _ = _load_lines(tables.city_lines, output)
    changes = revisions.latest_per_key(accepted, SERIES_KEY, ["line_id"])
    return _merge_changes(
        register, materialize(changes.withColumn("withdrawn", lit(False))), "line_id"
    )


def archive_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge new, late, corrected and withdrawn readings into the archive.

    Uses the last report received for each reading. Returns the full archive, with each row marked
    'kept', 'updated' or 'inserted'. Reports with an incomplete key are written to ``quarantine``.
    """
    output = output or new_scratch_path(spark, "archive")
    tables = InputTables(spark, data_dir)
    archive = RevisedTable(spark, f"{output}/archive", READING_KEY, year("date"))
    feed = tables.feed
    *_, latest_reports = run_concurrently(
        spark,
        lambda: archive.initialise(
            lambda: _mark_unchanged(tables.weather, "report_id")
        ),
        lambda: save_table(
            revisions.unkeyed_reports(feed).distinct(), f"{output}/quarantine"
        ),
        lambda: materialize(revisions.winning_reports(feed)),
    )
    return _merge_changes(archive, latest_reports, "report_id")


def feature_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally refresh the feature table from the feed and return the changed rows.

    One corrected reading affects the features of up to 30 subsequent days. The refreshed table
    matches a full rebuild, so a second refresh returns no rows.
    """
    output = output or new_scratch_path(spark, "features")
    tables = InputTables(spark, data_dir)
    features = RevisedTable(spark, f"{output}/features", READING_KEY, year("date"))

    def build_initial_features() -> DataFrame:
        return revisions.minimum_features(series_minima(tables.weather))

    def compute_revised_minima() -> DataFrame:
        latest_reports = materialize(revisions.winning_reports(tables.feed))
        return materialize(revisions.reported_minima(tables.weather, latest_reports))

    _, revised_minima = run_concurrently(
        spark,
        lambda: features.initialise(build_initial_features),
        compute_revised_minima,
    )
    changes = materialize(revisions.feature_changes(features.read(), revised_minima))
    is_removed = col("outcome") == "removed"
    features.revise(
        changes.filter(~is_removed).drop("outcome"), changes.filter(is_removed)
    )
    return changes
