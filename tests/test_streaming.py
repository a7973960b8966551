"""Streaming and incremental jobs over logs split into arriving batch files."""

import os
import time

import pyarrow.parquet as pq
import pytest

from catalogscope import jobs
from catalogscope.operators.visits import last_object_visit
from catalogscope.sources.catalog import read_catalog, table_path
from catalogscope.streaming import incremental, reports
from catalogscope.streaming.updates import UpdateLog
from tests.oracle import spark_rows

AS_OF = "2026-07-01"


def split_log(src: str, folder: str, parts: int, first: int = 0, last: int | None = None) -> list[str]:
    """Write slices ``first..last`` of ``parts`` equal slices of ``src`` as files, oldest first."""
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    os.makedirs(folder, exist_ok=True)
    written = []
    for i in range(first, parts if last is None else last):
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        stamp = 1_700_000_000 + i
        os.utime(path, (stamp, stamp))
        written.append(path)
        time.sleep(0.01)
    return written


def same(a, b):
    assert spark_rows(a) == spark_rows(b)


@pytest.fixture()
def cat(spark, sf0001):
    return read_catalog(spark, sf0001)


def test_update_log_latest_and_folded(spark, tmp_path):
    schema = "k string, v long"
    log = UpdateLog(spark, str(tmp_path / "u"), spark.createDataFrame([], schema).schema)
    log.write(spark.createDataFrame([("a", 1), ("b", 5), (None, 2)], schema), 0)
    log.write(spark.createDataFrame([("a", 3)], schema), 1)
    log.write(spark.createDataFrame([("a", 4), (None, 7)], schema), 1)
    latest = {r.k: r.v for r in log.latest(["k"]).collect()}
    assert latest == {"a": 4, "b": 5, None: 7}
    from pyspark.sql import functions as F

    folded = {r.k: r.s for r in log.folded(["k"], [F.sum("v").alias("s")]).collect()}
    assert folded == {"a": 5, "b": 5, None: 9}


def within_tolerance(approx, exact):
    e = {r["date"]: r for r in exact.collect()}
    a = {r["date"]: r for r in approx.collect()}
    assert a.keys() == e.keys()
    for day, row in e.items():
        assert a[day]["number_of_queries"] == row["number_of_queries"]
        for col in ("number_of_unique_queries", "number_of_active_users"):
            assert abs(a[day][col] - row[col]) <= max(1, 0.05 * row[col]), (day, col)


@pytest.mark.parametrize("start, read, batch, log", [
    (reports.start_last_object_visit, reports.read_last_object_visit, last_object_visit, "catalog_visits"),
])
def test_late_and_unsuffixed_files_are_counted(spark, cat, sf0001, tmp_path, start, read, batch, log):
    logs, root = str(tmp_path / "log"), str(tmp_path / "state")
    src = table_path(sf0001, log)
    split_log(src, logs, 3, first=1)
    reports.run_to_end(start(spark, cat, logs, root))
    late = split_log(src, logs, 3, last=1)[0]
    os.rename(late, late.removesuffix(".parquet"))
    month_before = 1_700_000_000 - 30 * 86_400
    os.utime(late.removesuffix(".parquet"), (month_before, month_before))
    reports.run_to_end(start(spark, cat, logs, root, max_files_per_trigger=2))
    same(read(spark, root), batch(cat))


@pytest.mark.parametrize("name", [
    "streaming_daily_article_visits",
    "streaming_last_object_visit",
    "streaming_workbook_profiles",
    "user_last_visit_upsert",
    "streaming_daily_flag_activity",
    "streaming_user_activity_status",
    "streaming_daily_bi_visits",
    "daily_query_stats_incremental",
    "streaming_daily_query_stats",
    "streaming_daily_visits_by_type",
])
def test_jobs_take_all_files_of_a_log_as_one_batch(spark, sf0001, monkeypatch, name):
    class Opened(Exception):
        pass

    def open_log(spark, path, table, max_files_per_trigger=1):
        raise Opened(max_files_per_trigger)

    monkeypatch.setattr(reports, "log_stream", open_log)
    monkeypatch.setattr(incremental, "log_stream", open_log)
    with pytest.raises(Opened) as opened:
        getattr(jobs, name)(spark, sf0001)
    assert opened.value.args == (None,)


@pytest.mark.parametrize("start, read, batch", [
    (reports.start_daily_article_visits, reports.read_daily_article_visits, jobs.daily_article_visits),
    (reports.start_last_object_visit, reports.read_last_object_visit, jobs.last_object_visit),
    (reports.start_workbook_profiles, reports.read_workbook_profiles, jobs.workbook_profiles),
])
def test_streamed_batches_add_up_after_a_restart(spark, cat, sf0001, tmp_path, start, read, batch):
    logs, root = str(tmp_path / "visits"), str(tmp_path / "state")
    for first, last in ((1, None), (0, 1)):
        split_log(table_path(sf0001, "catalog_visits"), logs, 3, first=first, last=last)
        reports.run_to_end(start(spark, cat, logs, root))
    same(read(spark, root), batch(spark, sf0001))
