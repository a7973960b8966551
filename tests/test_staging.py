"""Staged results: stored once, read by every report, and deleted with their scope."""

import os

import pytest
from catalogscope.session import checkpoint_root
from catalogscope.sources.catalog import read_catalog
from catalogscope.staging import staged


@pytest.fixture
def shared_files(spark):
    """Names of the files below the checkpoint folder whose path has ``staged`` in it."""
    root = checkpoint_root(spark).removeprefix("file:")
    return lambda: [f for folder, _, files in os.walk(root) for f in files if "staged" in folder]


def test_a_result_is_built_once_and_deleted_with_its_scope(spark, sf0001, shared_files):
    built = []
    with staged(read_catalog(spark, sf0001)) as cat:
        for _ in range(3):
            rows = cat.shared("types", lambda: built.append(1) or cat.types)
            assert rows.count() == cat.types.count()
        assert built == [1] and shared_files()
    assert not shared_files()


def test_without_a_scope_nothing_is_stored(spark, sf0001, shared_files):
    cat = read_catalog(spark, sf0001)
    assert cat.shared("types", lambda: cat.types) is cat.types and not shared_files()


def test_only_named_results_are_stored(spark, sf0001):
    with staged(read_catalog(spark, sf0001), only={"a"}) as cat:
        assert cat.shared("a", lambda: cat.types).inputFiles() != cat.types.inputFiles()
        assert cat.shared("b", lambda: cat.types).inputFiles() == cat.types.inputFiles()
