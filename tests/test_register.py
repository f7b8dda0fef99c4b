"""The change feed applied to the register, against a plain-Python replay."""

from __future__ import annotations

import datetime
import os

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kerbside.config import read_input
from kerbside.plans import register

ATTRS = register.ATTRIBUTES
PRIO = register.CHANGE_PRIORITY


def _attr_key(values):
    # nulls lowest, then natural order
    return tuple((v is not None, v) for v in values)


def event_key(e):
    return (e["changed_at"], PRIO[e["change_type"]], _attr_key([e[c] for c in ATTRS]))


def replay(vehicles, updates, until=None):
    reg = {}
    for v in vehicles:
        reg[v["vehicle_id"]] = tuple(v[c] for c in ATTRS)
    best = {}
    for e in updates:
        if until is not None and e["changed_at"] > until:
            continue
        k = event_key(e)
        if e["vehicle_id"] not in best or k > best[e["vehicle_id"]][0]:
            best[e["vehicle_id"]] = (k, e)
    for vid, (_, e) in best.items():
        if e["change_type"] == "D":
            reg.pop(vid, None)
        else:
            reg[vid] = tuple(e[c] for c in ATTRS)
    return reg


def _rows(df):
    return {r["vehicle_id"]: tuple(r[c] for c in ATTRS) for r in df.collect()}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def inputs(request, spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    v = read_input(spark, d, "vehicles")
    u = read_input(spark, d, "vehicle_updates")
    return d, v, u, [r.asDict() for r in v.collect()], [r.asDict() for r in u.collect()]


def test_apply_matches_replay(spark, inputs):
    _, v, u, vrows, urows = inputs
    assert _rows(register.apply_updates(v, u)) == replay(vrows, urows)


def test_as_of_matches_replay(spark, inputs):
    d, v, u, vrows, urows = inputs
    t = datetime.datetime(2023, 7, 1)
    assert _rows(register.vehicles_as_of(spark, d)) == replay(vrows, urows, until=t)


def test_cogroup_merge_equals_apply(spark, inputs):
    d, v, u, vrows, urows = inputs
    merged = register.register_cogroup_merge(spark, d)
    assert _rows(merged) == replay(vrows, urows)
    distinct_events = {}
    for e in urows:
        distinct_events.setdefault(e["vehicle_id"], set()).add(tuple(sorted(e.items(), key=lambda x: x[0])))
    for r in merged.collect():
        assert r["n_events"] == len(distinct_events.get(r["vehicle_id"], ()))


def test_diff_lists_changes(spark, inputs):
    d, v, u, vrows, urows = inputs
    before = {r["vehicle_id"]: tuple(r[c] for c in ATTRS) for r in vrows}
    after = replay(vrows, urows)
    want = {}
    for vid in set(before) | set(after):
        if vid not in before:
            want[vid] = ("added", [])
        elif vid not in after:
            want[vid] = ("removed", [])
        else:
            cols = [c for c, a, b in zip(ATTRS, before[vid], after[vid]) if a != b]
            if cols:
                want[vid] = ("changed", cols)
    got = {r.vehicle_id: (r.change, list(r.changed_columns)) for r in register.register_changes_diff(spark, d).collect()}
    assert got == want


def test_history_versions(spark, inputs):
    _, v, u, vrows, urows = inputs
    hist = register.history_versions(v, u).collect()
    # the last version of each vehicle present now equals the applied register
    current = {r.vehicle_id: tuple(r[c] for c in ATTRS) for r in hist if r.is_current}
    assert current == replay(vrows, urows)
    by_vehicle = {}
    for r in hist:
        by_vehicle.setdefault(r.vehicle_id, []).append(r)
    for versions in by_vehicle.values():
        versions.sort(key=lambda r: (r.valid_from is not None, r.valid_from))
        for a, b in zip(versions, versions[1:]):
            assert a.valid_to is not None and a.valid_to <= b.valid_from


def test_late_event_cannot_revive_a_delete(spark):
    vehicles = spark.createDataFrame([(1, "A", "M", "RED", "PE", 1000, "2010-01-01")], register.REGISTER_SCHEMA)
    schema = ("vehicle_id bigint, change_type string, changed_at timestamp_ntz, make string, model string, "
              "colour string, fuel_type string, cylinder_capacity int, first_use_date string")
    t1, t2 = datetime.datetime(2023, 5, 1), datetime.datetime(2023, 3, 1)
    # delete first, then an older update arriving late
    updates = spark.createDataFrame(
        [(1, "D", t1, None, None, None, None, None, None), (1, "U", t2, "B", "M", "BLUE", "PE", 1000, "2010-01-01")],
        schema,
    )
    assert register.apply_updates(vehicles, updates).count() == 0
    # same instant: delete beats update
    same = spark.createDataFrame(
        [(1, "U", t1, "B", "M", "BLUE", "PE", 1000, "x"), (1, "D", t1, None, None, None, None, None, None)], schema
    )
    assert register.apply_updates(vehicles, same).count() == 0


def test_one_merge_call_takes_many_vehicles():
    """Made-up vehicles: unchanged, updated twice, deleted, new, and one whose event came twice."""
    kinds = {"cylinder_capacity": pa.int32(), "vehicle_id": pa.int64(), "prio": pa.int32(), "changed_at": pa.int64()}

    def table(rows, columns):
        return pa.table({c: pa.array([r.get(c) for r in rows], kinds.get(c, pa.string())) for c in columns})

    stored = table([{"vehicle_id": v, "make": "A"} for v in (1, 2, 3, 5)], register.REGISTER_COLUMNS)
    events = [(2, 10, 2, "B"), (2, 20, 2, "C"), (3, 5, 3, None), (4, 7, 1, "D"), (5, 8, 2, "E"), (5, 8, 2, "E")]
    columns = ("vehicle_id", "changed_at", "prio", "make")
    feed = table([dict(zip(columns, e)) for e in events], [*register.REGISTER_COLUMNS, "changed_at", "prio"])
    got = register.merge_vehicles(stored, feed).to_pylist()
    assert sorted((r["vehicle_id"], r["make"], r["n_events"]) for r in got) == [
        (1, "A", 0), (2, "C", 2), (4, "D", 1), (5, "E", 1)
    ]


def test_merge_operator_is_called_per_group_of_vehicles(spark, small_dir, monkeypatch):
    vehicles, updates = (read_input(spark, small_dir, name) for name in ("vehicles", "vehicle_updates"))
    monkeypatch.setattr(register, "ROWS_TOGETHER", 300)
    got = register.merged_register(vehicles, updates)
    n = updates.distinct().groupBy("vehicle_id").agg(F.count("*").alias("n_events"))
    want = register.apply_updates(vehicles, updates).join(n, "vehicle_id", "left").fillna(0, "n_events")
    assert sorted(map(str, got.collect())) == sorted(map(str, want.select(*got.columns).collect()))
