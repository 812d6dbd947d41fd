"""Tests that streaming results match the reference SQL regardless of batching or restarts."""

from datetime import datetime, timedelta

import pytest

from daypanel.plans import sql
from daypanel.streaming.deliveries import StationSessionsJob
from tests.support import (
    create_df,
    make_series,
    collect_tuples,
)

START = datetime(2013, 1, 1)


def report(report_id, hours, withdrawn=False, reading=None):
    return (
        report_id,
        START + timedelta(hours=hours),
        withdrawn,
        *(reading or make_series([1.0])[0]),
    )


def test_late_report_merges_sessions_across_gap(spark, tmp_path):
    job = StationSessionsJob(spark, str(tmp_path / "output"))
    scratch_dir = str(tmp_path / "scratch")
    job.apply(
        create_df(spark, [report(1, 0), report(2, 96)], "weather_feed"), 0, scratch_dir
    )
    assert collect_tuples(job.result().select("n_reports", "silent_seconds")) == [
        (1, None),
        (1, 96 * 3600),
    ]
    job.apply(
        create_df(spark, [report(3, 48), report(1, 0)], "weather_feed"), 1, scratch_dir
    )
    assert collect_tuples(job.result().select("n_reports", "silent_seconds")) == [
        (3, None)
    ]
