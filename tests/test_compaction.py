"""Compaction of the tables maintained from log batches."""

import os

import pytest
from catalogscope.operators.visits import last_object_visit
from catalogscope.sources.catalog import read_catalog
from catalogscope.streaming.updates import UpdateLog

AS_OF = "2026-07-01"


@pytest.fixture(scope="module")
def cat(spark, sf0001):
    return read_catalog(spark, sf0001)


def test_a_base_counts_only_once_it_is_complete(spark, tmp_path):
    log = UpdateLog(spark, str(tmp_path / "log"), spark.range(1).schema)
    for batch_id in range(3):
        log.write(spark.range(batch_id, batch_id + 1), batch_id)
    log.compact(0)
    unfinished = tmp_path / "log_base" / "upto=1"
    unfinished.mkdir()
    assert log.compacted == 0 and sorted(r.id for r in log.table().collect()) == [0, 1, 2]
    log.compact(1)
    assert log.compacted == 1 and sorted(r.id for r in log.table().collect()) == [0, 1, 2]
    assert sorted(os.listdir(tmp_path / "log")) == ["batch_id=2"]


def test_folders_of_another_process_stay_but_are_not_read(spark, tmp_path, monkeypatch):
    log = UpdateLog(spark, str(tmp_path / "log"), spark.range(1).schema)
    log.write(spark.range(2), 0)
    monkeypatch.setattr("catalogscope.streaming.updates._written", set())
    log.compact(0)
    assert os.listdir(tmp_path / "log") == ["batch_id=0"] and log.table().count() == 2
