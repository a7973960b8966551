"""The validating catalog reader.

A :class:`Catalog` is the bundle of nine catalog tables that every report
reads. Tables are opened lazily, one Parquet dataset per table, and each one is
checked against its declared schema before any report touches it: a missing
column, or a column whose stored type cannot be read as declared, raises
:class:`CatalogSchemaError` naming the table and the column. Only metadata is
read for the check, so it costs the same on a gigabyte or a petabyte.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catalogscope.functions.joins import broadcast_if_small
from catalogscope.sources.schemas import TABLES
from catalogscope.staging import StagedResults

# Stored types that widen losslessly to a declared 64-bit integer.
_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


class CatalogSchemaError(ValueError):
    """A catalog table lacks a declared column or stores it as another type."""

    def __init__(self, table: str, column: str, problem: str):
        super().__init__(f"table {table!r}, column {column!r}: {problem}")
        self.table = table
        self.column = column


def _readable_as(stored: T.DataType, declared: T.DataType) -> bool:
    if stored == declared:
        return True
    if isinstance(declared, T.LongType):
        return isinstance(stored, _INTEGRAL)
    return False


def conform(df: DataFrame, table: str, schema: T.StructType | None = None) -> DataFrame:
    """Check ``df`` against the declared schema of ``table`` and project it to it.

    Extra columns are dropped, integral columns are widened to bigint, and
    anything else that differs raises :class:`CatalogSchemaError`.
    """
    declared = schema if schema is not None else TABLES[table]
    stored = {f.name: f.dataType for f in df.schema.fields}
    cols: list[Column] = []
    for field in declared.fields:
        if field.name not in stored:
            raise CatalogSchemaError(table, field.name, "missing")
        have = stored[field.name]
        if not _readable_as(have, field.dataType):
            raise CatalogSchemaError(
                table,
                field.name,
                f"stored as {have.simpleString()}, declared {field.dataType.simpleString()}",
            )
        c = F.col(field.name)
        cols.append(c if have == field.dataType else c.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def conform_files(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read ``table`` like :func:`conform`, after checking the columns of every file of it.

    Spark takes a table's columns from one file and reads a column that another
    file lacks as NULL. Here a column that is missing from any file, or that files
    store as different types, raises :class:`CatalogSchemaError`. Spark reads each
    footer in a small job, several at a time.
    """
    df = spark.read.parquet(path)
    files = df.inputFiles()
    if len(files) > 1:
        stored = {f.name: f.dataType for f in df.schema.fields}

        def check(file: str) -> None:
            part = spark.read.parquet(unquote(file))
            conform(part, table)
            for field in TABLES[table].fields:
                have = part.schema[field.name].dataType
                if have != stored.get(field.name, have):
                    raise CatalogSchemaError(table, field.name, f"stored as {have.simpleString()} and as {stored[field.name].simpleString()}")

        with ThreadPoolExecutor(16) as pool:
            list(pool.map(check, files))
    return conform(df, table)


def table_path(root: str, table: str) -> str:
    """Location of one table in a catalog export: ``<root>/<table>.parquet``."""
    return os.path.join(root, f"{table}.parquet")


class Catalog:
    """Lazily opened, schema-checked catalog tables.

    ``paths`` maps table names to Parquet locations (a file or a directory of
    files); use :func:`read_catalog` to derive it from an export folder. Tables
    may also be supplied directly as DataFrames, which is how tests and
    streaming jobs pass in-memory or static inputs.
    """

    # Size below which a dictionary table (types, fields) is broadcast.
    DICTIONARY_BROADCAST_BYTES = 64 * 1024 * 1024

    def __init__(
        self,
        spark: SparkSession,
        paths: Mapping[str, str] | None = None,
        frames: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self._paths = dict(paths or {})
        self._frames: dict[str, DataFrame] = {}
        for name, df in (frames or {}).items():
            self._frames[name] = conform(df, name)
        self._replaced = set(self._frames)
        self._dicts: dict[str, DataFrame] = {}
        self._few: dict[str, DataFrame] = {}
        self._staging: StagedResults | None = None

    def table(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise KeyError(f"unknown catalog table {name!r}")
        if name not in self._frames:
            if name not in self._paths:
                raise KeyError(f"catalog has no location for table {name!r}")
            raw = self.spark.read.parquet(self._paths[name])
            self._frames[name] = conform(raw, name)
        return self._frames[name]

    @property
    def paths(self) -> dict[str, str]:
        """Where the tables are stored, without those given as frames."""
        return {name: path for name, path in self._paths.items() if name not in self._replaced}

    def with_table(self, name: str, df: DataFrame) -> "Catalog":
        """A catalog sharing this one's tables, with ``name`` replaced by ``df``."""
        other = Catalog(self.spark, self._paths)
        other._frames = dict(self._frames)
        other._frames[name] = conform(df, name)
        other._replaced = self._replaced | {name}
        return other

    def with_staging(self, results: StagedResults) -> "Catalog":
        """A catalog of the same tables that stores what its reports share in ``results``."""
        self.validate()
        other = Catalog(self.spark, self._paths)
        other._frames, other._replaced = dict(self._frames), set(self._replaced)
        other._staging = results
        return other

    @property
    def is_staged(self) -> bool:
        return self._staging is not None

    def shared(self, name: str, build: Callable[[], DataFrame], partition_by: str | None = None) -> DataFrame:
        """A result that several reports use: stored once in a staging scope, else just its plan."""
        return build() if self._staging is None else self._staging.get(name, build, partition_by)

    def broadcast_if_few(self, name: str, build: Callable[[], DataFrame], most: int = 10_000) -> DataFrame:
        """The rows of ``build()``, marked for broadcast if they are counted to be at most ``most``.

        The count runs a job once for each catalog and name. It stops after ``most`` rows,
        which are then at hand and needn't be computed again.
        """
        if name not in self._few:
            rows = build()
            found = rows.limit(most + 1).collect()
            self._few[name] = rows if len(found) > most else F.broadcast(self.spark.createDataFrame(found, rows.schema))
        return self._few[name]

    def validate(self) -> None:
        """Open and check all nine tables now rather than on first use."""
        for name in TABLES:
            self.table(name)

    # Short names used throughout the operators.
    @property
    def types(self) -> DataFrame:
        return self.table("object_types")

    @property
    def fields(self) -> DataFrame:
        return self.table("object_fields")

    @property
    def users(self) -> DataFrame:
        return self.table("catalog_users")

    @property
    def objects(self) -> DataFrame:
        return self.table("catalog_objects")

    @property
    def bridge(self) -> DataFrame:
        return self.table("object_field_values")

    @property
    def values(self) -> DataFrame:
        return self.table("field_values")

    @property
    def visits(self) -> DataFrame:
        return self.table("catalog_visits")

    @property
    def query_log(self) -> DataFrame:
        return self.table("query_log")

    @property
    def flags(self) -> DataFrame:
        return self.table("object_flags")

    def dictionary(self, name: str) -> DataFrame:
        """``object_types`` or ``object_fields``, broadcast when its size allows.

        The size is checked once per catalog from the optimizer's estimate,
        which needs no job; beyond the limit the table is left to the
        planner's own join choice.
        """
        if name not in ("object_types", "object_fields"):
            raise KeyError(f"{name!r} is not a dictionary table")
        if name not in self._dicts:
            self._dicts[name] = broadcast_if_small(self.table(name), self.DICTIONARY_BROADCAST_BYTES)
        return self._dicts[name]


def read_catalog(
    spark: SparkSession, root: str, overrides: Mapping[str, str] | None = None
) -> Catalog:
    """Open the catalog export in ``root`` (one ``<table>.parquet`` per table).

    ``overrides`` maps table names to other locations, for example a snapshot
    version or a folder of arriving batches.
    """
    paths = {name: table_path(root, name) for name in TABLES}
    paths.update(overrides or {})
    return Catalog(spark, paths)
