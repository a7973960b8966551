"""Differential tests on random small catalogs with heavy key collisions.

Every name, email and identifier is generated for the test. Pools are kept
tiny so that UUIDs are shared across types, pointers dangle or repeat,
emails differ only by case, and users share names and mailboxes.
"""

import datetime as dt
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from catalogscope import jobs
from catalogscope.operators import attributes
from catalogscope.plans import bi
from catalogscope.sources.catalog import table_path
from catalogscope.sources.schemas import TABLES
from tests.oracle import assert_same

SEEDS = [7, 19, 23]
UUIDS = [f"u{i}" for i in range(6)]
TYPES = [0, 1, 6, 7, 31, 99]
EMAILS = ["a@example.test", "A@example.test", "b@example.test", " b@example.test", None]
FIELDS = [(3, "title"), (8, "steward"), (1007, "steward"), (50, "Steward"), (9, "deleted"),
          (51, "deleted "), (10, "email"), (3039, "created_at"), (3193, "name"), (3216, "num_sheets"),
          (3219, "num_views"), (3234, "owner"), (3361, "updated_at")]


def _values(rng):
    rows = [("b:t", None, True, None, None, None, None), ("b:f", None, False, None, None, None, None),
            ("null", None, None, None, None, None, None)]
    for e in EMAILS[:-1]:
        rows.append((f"t:{e}", e, None, None, None, None, None))
    for i in range(4):
        rows.append((f"i:{i}", None, None, i, None, None, None))
        rows.append((f"d:{i}", None, None, None, dt.datetime(2025, 1, 1 + i, 6), None, None))
        rows.append((f"x:{i}", f"title {i}", None, None, None, None, None))
    for u in UUIDS[:4]:
        for t in (6, 7):
            rows.append((f"r:{t}:{u}", None, None, None, None, u, t))
    rows.append(("r:bad", None, None, None, None, None, 6))
    rows += [rng.choice(rows) for _ in range(3)]
    return rows


def _bridge(rng, keys, fps, field_ids):
    """Attribute chains that reach reports, plus random noise rows."""
    src = lambda: rng.choice(["catalog", "user", None])
    rows = []
    for key in keys:
        for fp in rng.sample(["b:t", "b:f", "b:f", "null", "dangling"], rng.randint(0, 2)):
            rows.append((*key, rng.choice([9, 9, 9, 51]), fp, src()))
        for _ in range(rng.randint(0, 2)):
            target = rng.choice([f"r:{t}:{u}" for u in UUIDS[:4] for t in (6, 7)] + ["r:bad", "dangling"])
            rows.append((*key, rng.choice([8, 1007, 50]), target, src()))
        if key[1] in (6, 7):
            for _ in range(rng.randint(1, 2)):
                rows.append((*key, rng.choice([10, 3, 9999]), rng.choice([f"t:{e}" for e in EMAILS[:-1]]), src()))
        if key[1] == 31:
            if rng.random() < 0.7:
                rows.append((*key, 9, "b:f", src()))
            pools = {3234: ["t:a@example.test", "x:1", "null"], 3039: ["d:0", "d:1"], 3361: ["d:2", "null"],
                     3216: ["i:1", "i:2"], 3219: ["i:3", "null"], 3193: ["x:2", "x:3"]}
            for fid, pool in pools.items():
                for fp in rng.sample(pool, rng.choice([0, 1, 1, 1, 2])):
                    rows.append((*key, fid, fp, src()))
        if key[1] == 0:
            for fp in rng.choices(["x:0", "x:1", "null", "dangling"], k=rng.randint(0, 2)):
                rows.append((*key, 3, fp, src()))
    rows += [(*rng.choice(keys), rng.choice(field_ids), rng.choice(fps), src()) for _ in range(60)]
    return rows + rng.sample(rows, 10)


def random_catalog(seed: int, folder: str) -> str:
    rng = random.Random(seed)
    values = _values(rng)
    fps = [v[0] for v in values] + ["dangling"]
    field_ids = [f for f, _ in FIELDS] + [9999]
    keys = [(u, t) for u in UUIDS for t in TYPES]
    tables = {
        "object_types": [(0, "article"), (1, "table"), (6, "user"), (7, "group"), (31, "tableau_workbook"),
                         (32, "Tableau_Project")],
        "object_fields": FIELDS,
        "catalog_users": [(i, f"name{i % 4}", rng.choice(EMAILS), rng.choice([f"D{i}", None]),
                           rng.choice([True, True, False, None]), rng.choice([True, False, None]), "t")
                          for i in range(1, 9)],
        "catalog_objects": [(*k, rng.choice([f"/{k[0]}/{k[1]}", None])) for k in rng.sample(keys, 28)]
        + [(*k, f"/{k[0]}/{k[1]}") for k in rng.sample(keys, 4)],
        "object_field_values": _bridge(rng, keys, fps, field_ids),
        "field_values": values,
        "catalog_visits": [(rng.choice([1, 2, 3, 99, None]), *rng.choice(keys),
                            rng.choice([dt.datetime(2026, 6, rng.randint(1, 3), rng.randint(0, 23)), None]))
                           for _ in range(200)]
        + [(2, u, 31, dt.datetime(2026, 6, 2, rng.randint(0, 23))) for u in UUIDS if rng.random() < 0.8],
        "query_log": [(rng.randint(1, 4), dt.datetime(2026, 6, rng.randint(1, 3), 5),
                       rng.choice(["q1", "q2", None])) for _ in range(50)],
        "object_flags": [(*rng.choice(keys), rng.choice([1, 2, 3, 4, 5, 99]), rng.randint(1, 5),
                          rng.choice([True, False, None]), dt.datetime(2026, 6, rng.randint(1, 3), 8))
                         for _ in range(120)],
    }
    os.makedirs(folder, exist_ok=True)
    for name, rows in tables.items():
        schema = TABLES[name]
        arrow_schema = pa.schema([(f.name, {"bigint": pa.int64(), "string": pa.string(), "boolean": pa.bool_(),
                                            "timestamp_ntz": pa.timestamp("us")}[f.dataType.simpleString()])
                                  for f in schema.fields])
        cols = list(zip(*rows)) if rows else [[] for _ in schema.fields]
        table = pa.table({f.name: pa.array(list(c), type=arrow_schema.field(f.name).type)
                          for f, c in zip(schema.fields, cols)}, schema=arrow_schema)
        pq.write_table(table, table_path(folder, name))
    return folder


CASES = {
    "deletion_status": attributes.DELETION_STATUS_SQL,
    "live_objects": attributes.LIVE_OBJECTS_SQL,
    "pivot_attributes": attributes.PIVOT_ATTRIBUTES_SQL,
    "workbook_profiles": bi.WORKBOOK_PROFILES_SQL,
}


@pytest.fixture(scope="module", params=SEEDS)
def random_dir(request, tmp_path_factory):
    return random_catalog(request.param, str(tmp_path_factory.mktemp(f"catalog{request.param}")))


@pytest.mark.parametrize("name", sorted(CASES))
def test_random_catalog_matches_sql(spark, random_dir, name):
    assert_same(getattr(jobs, name)(spark, random_dir), random_dir, CASES[name])
