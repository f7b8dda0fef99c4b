"""Keeping the vehicle register current from its change feed.

Each change event is U (full new row image), I (insert) or D (delete). A
vehicle's state is decided by its latest event by ``changed_at``; arrival order
does not matter and exact repeats count once. Among different events at the
same instant, D beats U beats I, then the greatest attributes win (compared in
column order, nulls lowest).

That rule is a ``max`` over an event struct (instant, priority, attributes),
which Spark computes as a partial aggregation: every task reduces its own
events per vehicle before the shuffle, whatever a vehicle's share of events.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.config import new_database, read_input
from kerbside.operators.aggregates import distinct_rows
from kerbside.operators.custom import map_cogroups
from kerbside.operators.distribute import distribute, tasks_for
from kerbside.operators.sequences import next_by_time, state_at
from kerbside.plans.flagship import passes_by_colour_of
from kerbside.plans.histories import by_vehicle_day
from kerbside.warehouse import tables

ATTRIBUTES = ["make", "model", "colour", "fuel_type", "cylinder_capacity", "first_use_date"]
REGISTER_COLUMNS = ["vehicle_id"] + ATTRIBUTES
REGISTER_SCHEMA = (
    "vehicle_id bigint, make string, model string, colour string, fuel_type string, "
    "cylinder_capacity int, first_use_date string"
)

# Precedence of change types at the same instant: delete over update over insert.
CHANGE_PRIORITY = {"D": 3, "U": 2, "I": 1}


def priority(change_type: Column) -> Column:
    out = F.lit(0)
    for code, rank in CHANGE_PRIORITY.items():
        out = F.when(change_type == code, F.lit(rank)).otherwise(out)
    return out


def event_struct(updates: DataFrame) -> Column:
    """The struct whose maximum is a vehicle's winning event."""
    return F.struct(
        F.col("changed_at"), priority(F.col("change_type")).alias("prio"), *[F.col(c) for c in ATTRIBUTES]
    )


def winning_events(updates: DataFrame) -> DataFrame:
    """One row per vehicle: its winning event as struct column ``w``."""
    return updates.groupBy("vehicle_id").agg(F.max(event_struct(updates)).alias("w"))


def winning_event_sql(where: str = "") -> str:
    return f"""
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY vehicle_id
      ORDER BY changed_at DESC, CASE change_type WHEN 'D' THEN 3 WHEN 'U' THEN 2 WHEN 'I' THEN 1 ELSE 0 END DESC,
               make DESC NULLS LAST, model DESC NULLS LAST, colour DESC NULLS LAST, fuel_type DESC NULLS LAST,
               cylinder_capacity DESC NULLS LAST, first_use_date DESC NULLS LAST) AS rn
    FROM vehicle_updates {where})
  WHERE rn = 1"""


def _applied_sql(where: str = "") -> str:
    return f"""
WITH w AS ({winning_event_sql(where)}),
v AS (SELECT DISTINCT * FROM vehicles)
SELECT coalesce(w.vehicle_id, v.vehicle_id) AS vehicle_id,
       CASE WHEN w.vehicle_id IS NULL THEN v.make ELSE w.make END AS make,
       CASE WHEN w.vehicle_id IS NULL THEN v.model ELSE w.model END AS model,
       CASE WHEN w.vehicle_id IS NULL THEN v.colour ELSE w.colour END AS colour,
       CASE WHEN w.vehicle_id IS NULL THEN v.fuel_type ELSE w.fuel_type END AS fuel_type,
       CASE WHEN w.vehicle_id IS NULL THEN v.cylinder_capacity ELSE w.cylinder_capacity END AS cylinder_capacity,
       CASE WHEN w.vehicle_id IS NULL THEN v.first_use_date ELSE w.first_use_date END AS first_use_date
FROM v FULL JOIN w ON v.vehicle_id = w.vehicle_id
WHERE w.vehicle_id IS NULL OR w.change_type <> 'D'
"""


# The register after the change feed, as DuckDB SQL.
APPLY_VEHICLE_UPDATES_SQL = _applied_sql()
VEHICLES_AS_OF_SQL = _applied_sql("WHERE changed_at <= TIMESTAMP '2023-07-01 00:00:00'")

CURRENT_PASSES_BY_COLOUR_SQL = f"""
WITH r AS ({APPLY_VEHICLE_UPDATES_SQL})
SELECT r.colour, count(*) AS count
FROM r JOIN tests t ON r.vehicle_id = t.vehicle_id
WHERE t.test_result = 'P'
GROUP BY r.colour
ORDER BY count, r.colour NULLS FIRST
"""

REGISTER_CHANGES_DIFF_SQL = f"""
WITH a AS ({APPLY_VEHICLE_UPDATES_SQL}),
b AS (SELECT DISTINCT * FROM vehicles),
j AS (
  SELECT coalesce(a.vehicle_id, b.vehicle_id) AS vehicle_id, a.vehicle_id IS NULL AS gone, b.vehicle_id IS NULL AS new,
         list_filter([
           CASE WHEN a.make IS DISTINCT FROM b.make THEN 'make' END,
           CASE WHEN a.model IS DISTINCT FROM b.model THEN 'model' END,
           CASE WHEN a.colour IS DISTINCT FROM b.colour THEN 'colour' END,
           CASE WHEN a.fuel_type IS DISTINCT FROM b.fuel_type THEN 'fuel_type' END,
           CASE WHEN a.cylinder_capacity IS DISTINCT FROM b.cylinder_capacity THEN 'cylinder_capacity' END,
           CASE WHEN a.first_use_date IS DISTINCT FROM b.first_use_date THEN 'first_use_date' END], lambda x: x IS NOT NULL) AS cols
  FROM a FULL JOIN b ON a.vehicle_id = b.vehicle_id)
SELECT vehicle_id,
       CASE WHEN new THEN 'added' WHEN gone THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN new OR gone THEN []::VARCHAR[] ELSE cols END AS changed_columns
FROM j WHERE new OR gone OR len(cols) > 0
"""


REGISTER_COGROUP_MERGE_SQL = f"""
WITH r AS ({APPLY_VEHICLE_UPDATES_SQL}),
n AS (SELECT vehicle_id, count(*) AS n_events FROM (SELECT DISTINCT * FROM vehicle_updates) GROUP BY vehicle_id)
SELECT r.*, coalesce(n.n_events, 0) AS n_events FROM r LEFT JOIN n ON r.vehicle_id = n.vehicle_id
"""

_PRIORITY_SQL = "CASE change_type WHEN 'D' THEN 3 WHEN 'U' THEN 2 WHEN 'I' THEN 1 ELSE 0 END"

VEHICLE_HISTORY_VERSIONS_SQL = f"""
WITH e AS (
  SELECT vehicle_id, changed_at, prio, make, model, colour, fuel_type, cylinder_capacity, first_use_date FROM (
    SELECT *, {_PRIORITY_SQL} AS prio,
           row_number() OVER (PARTITION BY vehicle_id, changed_at
                              ORDER BY {_PRIORITY_SQL} DESC, make DESC NULLS LAST, model DESC NULLS LAST,
                                       colour DESC NULLS LAST, fuel_type DESC NULLS LAST,
                                       cylinder_capacity DESC NULLS LAST, first_use_date DESC NULLS LAST) AS rn
    FROM vehicle_updates)
  WHERE rn = 1),
i AS (SELECT DISTINCT vehicle_id, CAST(NULL AS TIMESTAMP) AS changed_at, 0 AS prio, make, model, colour, fuel_type,
             cylinder_capacity, first_use_date FROM vehicles),
x AS (SELECT *, lead(changed_at) OVER (PARTITION BY vehicle_id ORDER BY changed_at NULLS FIRST) AS valid_to
      FROM (SELECT * FROM i UNION ALL SELECT * FROM e))
SELECT vehicle_id, changed_at AS valid_from, valid_to, make, model, colour, fuel_type, cylinder_capacity,
       first_use_date, valid_to IS NULL AS is_current
FROM x WHERE prio <> 3
"""


def apply_updates(vehicles: DataFrame, updates: DataFrame) -> DataFrame:
    """The register after the change feed: latest event wins, deletes remove."""
    reg = distinct_rows(vehicles, "vehicle_id").select(*REGISTER_COLUMNS)
    # Placed as the register is, so that the join need not move the register again.
    won = distribute(winning_events(updates), tasks_for(vehicles), ["vehicle_id"])
    merged = reg.join(won, "vehicle_id", "full")
    deleted = F.col("w.prio") == CHANGE_PRIORITY["D"]
    return merged.filter(F.col("w").isNull() | ~deleted).select(
        "vehicle_id",
        *[F.when(F.col("w").isNull(), F.col(c)).otherwise(F.col(f"w.{c}")).alias(c) for c in ATTRIBUTES],
    )


def apply_vehicle_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed and store the new register as a table; return it."""
    current = apply_updates(read_input(spark, data_dir, "vehicles"), read_input(spark, data_dir, "vehicle_updates"))
    db = new_database(spark, "register")
    tables.save_table(current, f"{db}.vehicles")
    return spark.table(f"{db}.vehicles")


def vehicles_as_of(spark: SparkSession, data_dir: str, instant: str = "2023-07-01 00:00:00") -> DataFrame:
    """The register as it stood at ``instant``: only events up to then are replayed."""
    updates = read_input(spark, data_dir, "vehicle_updates").filter(
        F.col("changed_at") <= F.lit(instant).cast("timestamp_ntz")
    )
    return apply_updates(read_input(spark, data_dir, "vehicles"), updates)


def current_passes_by_colour(spark: SparkSession, data_dir: str) -> DataFrame:
    current = apply_updates(read_input(spark, data_dir, "vehicles"), read_input(spark, data_dir, "vehicle_updates"))
    return passes_by_colour_of(current, read_input(spark, data_dir, "tests"))


def changes_between(before: DataFrame, after: DataFrame) -> DataFrame:
    """Vehicles added, removed or changed between two registers, with changed columns."""
    b = distinct_rows(before, "vehicle_id").select(
        "vehicle_id", F.lit(True).alias("_b"), *[F.col(c).alias(f"_b_{c}") for c in ATTRIBUTES]
    )
    a = after.select("vehicle_id", F.lit(True).alias("_a"), *[F.col(c).alias(f"_a_{c}") for c in ATTRIBUTES])
    j = b.join(a, "vehicle_id", "full")
    differing = F.array_compact(
        F.array(*[F.when(~F.col(f"_b_{c}").eqNullSafe(F.col(f"_a_{c}")), F.lit(c)) for c in ATTRIBUTES])
    )
    change = (
        F.when(F.col("_b").isNull(), F.lit("added"))
        .when(F.col("_a").isNull(), F.lit("removed"))
        .when(F.size(differing) > 0, F.lit("changed"))
    )
    empty = F.array().cast("array<string>")
    return j.select(
        "vehicle_id",
        change.alias("change"),
        F.when(change == "changed", differing).otherwise(empty).alias("changed_columns"),
    ).filter(F.col("change").isNotNull())


def register_changes_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    vehicles = read_input(spark, data_dir, "vehicles")
    after = apply_updates(vehicles, read_input(spark, data_dir, "vehicle_updates"))
    return changes_between(vehicles, after)


TESTS_OF_DELETED_VEHICLES_SQL = """
SELECT test_id, vehicle_id, test_date, test_result FROM tests
WHERE vehicle_id IN (SELECT vehicle_id FROM vehicle_updates WHERE change_type = 'D')
"""


def tests_of_deleted_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tests whose vehicle was deleted at some point: an IN subquery (a semi join).

    Repeated deletions do not matter to it, and left as they are they let adaptive
    execution split a hot vehicle's tests.
    """
    deleted = read_input(spark, data_dir, "vehicle_updates").filter(F.col("change_type") == "D").select("vehicle_id")
    tests = read_input(spark, data_dir, "tests")
    return tests.filter(F.col("vehicle_id").isin(deleted)).select("test_id", "vehicle_id", "test_date", "test_result")


def history_versions(vehicles: DataFrame, updates: DataFrame) -> DataFrame:
    """One row per version of each vehicle, with its validity interval.

    The register row is the first version (valid_from null). Counted events are
    the winners per (vehicle, instant); each U or I opens a version, a D only
    closes one. A version is valid until the vehicle's next counted event,
    found by a prefix aggregate in reversed time (no window per vehicle).
    """
    per_instant = updates.groupBy("vehicle_id", "changed_at").agg(F.max(event_struct(updates)).alias("w"))
    events = per_instant.select(
        "vehicle_id",
        F.col("changed_at").alias("valid_from"),
        F.col("w.prio").alias("prio"),
        *[F.col(f"w.{c}").alias(c) for c in ATTRIBUTES],
    )
    initial = distinct_rows(vehicles, "vehicle_id").select(
        "vehicle_id", F.lit(None).cast("timestamp_ntz").alias("valid_from"), F.lit(0).alias("prio"),
        *ATTRIBUTES,
    )
    timeline = initial.unionByName(events)
    tasks = tasks_for(vehicles.select("vehicle_id").union(updates.select("vehicle_id")))
    with_next = next_by_time(timeline, "vehicle_id", "valid_from", [], tasks=tasks)
    with_end = with_next.withColumn("valid_to", F.col("next.valid_from")).drop("next")
    versions = with_end.filter(F.col("prio") != CHANGE_PRIORITY["D"])
    return versions.select(
        "vehicle_id", "valid_from", "valid_to", *ATTRIBUTES, F.col("valid_to").isNull().alias("is_current")
    )


def vehicle_history_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the version history and store it as a table; return the stored rows."""
    history = history_versions(read_input(spark, data_dir, "vehicles"), read_input(spark, data_dir, "vehicle_updates"))
    db = new_database(spark, "history")
    tables.save_table(history, f"{db}.vehicle_history")
    return spark.table(f"{db}.vehicle_history")


MERGED_SCHEMA = REGISTER_SCHEMA + ", n_events bigint"


# Rows that one call of the merge operator gets on average, register rows and events together.
ROWS_TOGETHER = 50_000


def merge_vehicles(register_rows: pa.Table, event_rows: pa.Table) -> pa.Table:
    """Merge the register rows and all events of many vehicles.

    Repeated events count once. The latest event gives a vehicle's row; if it is a
    delete, the vehicle has none. Ties go to the greatest priority, then attributes.
    """
    events = event_rows.group_by(event_rows.column_names).aggregate([])
    order = [("vehicle_id", "ascending"), *((c, "descending") for c in ("changed_at", "prio", *ATTRIBUTES))]
    events = events.take(pc.sort_indices(events, order, null_placement="at_end"))
    places = events.select(["vehicle_id"]).append_column("place", pa.array(range(events.num_rows), pa.int64()))
    found = places.group_by("vehicle_id").aggregate([("place", "min"), ("place", "count")])
    winners = events.take(found.column("place_min")).append_column("n_events", found.column("place_count"))
    changed = pc.is_in(register_rows.column("vehicle_id"), value_set=found.column("vehicle_id").combine_chunks())
    unchanged = register_rows.filter(pc.invert(changed)).select(REGISTER_COLUMNS)
    return pa.concat_tables([
        winners.filter(pc.not_equal(winners.column("prio"), CHANGE_PRIORITY["D"])).select([*REGISTER_COLUMNS, "n_events"]),
        unchanged.append_column("n_events", pa.array([0] * unchanged.num_rows, pa.int64())),
    ])


def merged_register(vehicles: DataFrame, updates: DataFrame) -> DataFrame:
    """The register after the change feed, with each vehicle's number of events, by a cogroup operator.

    The operator gets a vehicle's register rows and its whole list of events together. As a
    vehicle has few of them, one call gets those of many vehicles, chosen by a hash of the id.
    """
    groups = -(-(vehicles.count() + updates.count()) // ROWS_TOGETHER) or 1
    together = F.pmod(F.xxhash64("vehicle_id"), F.lit(groups)).alias("together")
    reg = distinct_rows(vehicles, "vehicle_id").select(*REGISTER_COLUMNS, together)
    events = updates.select(*REGISTER_COLUMNS, "changed_at", priority(F.col("change_type")).alias("prio"), together)
    return map_cogroups(reg, events, ["together"], merge_vehicles, MERGED_SCHEMA)


def register_cogroup_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge register and change feed per vehicle in a user-defined cogroup operator."""
    return merged_register(read_input(spark, data_dir, "vehicles"), read_input(spark, data_dir, "vehicle_updates"))


_AT_TEST_SQL = ", ".join(
    f"CASE WHEN e.vehicle_id IS NULL THEN v.{c} WHEN e.change_type <> 'D' THEN e.{c} END AS {c}" for c in ATTRIBUTES
)

TESTS_WITH_DETAILS_AT_TEST_SQL = f"""
WITH t AS (SELECT DISTINCT * FROM tests),
v AS (SELECT DISTINCT * FROM vehicles),
e AS (
  SELECT * FROM (
    SELECT u.*, d.test_date, row_number() OVER (
      PARTITION BY d.vehicle_id, d.test_date
      ORDER BY changed_at DESC, {_PRIORITY_SQL} DESC, make DESC NULLS LAST, model DESC NULLS LAST,
               colour DESC NULLS LAST, fuel_type DESC NULLS LAST, cylinder_capacity DESC NULLS LAST,
               first_use_date DESC NULLS LAST) AS rn
    FROM (SELECT DISTINCT vehicle_id, test_date FROM t) d
    JOIN vehicle_updates u ON u.vehicle_id = d.vehicle_id AND u.changed_at <= CAST(d.test_date AS TIMESTAMP))
  WHERE rn = 1)
SELECT t.test_id, t.vehicle_id, t.test_date, t.test_result,
       coalesce(e.change_type <> 'D', v.vehicle_id IS NOT NULL) AS registered, {_AT_TEST_SQL}
FROM t LEFT JOIN v ON v.vehicle_id = t.vehicle_id
LEFT JOIN e ON e.vehicle_id = t.vehicle_id AND e.test_date = t.test_date
"""


def details_at_test(tests: DataFrame, vehicles: DataFrame, updates: DataFrame) -> DataFrame:
    """Each test with its vehicle's register row as it stood when the test day began.

    An event counts from the first day that begins at or after it. Tests and events meet
    as one row per vehicle and day, and the tests then join these rows by both, so a
    vehicle with very many tests is spread over its days.
    """
    placed = by_vehicle_day(tests)
    day = F.to_date("changed_at")
    counts_from = F.when(F.col("changed_at") > day.cast("timestamp_ntz"), F.date_add(day, 1)).otherwise(day)
    events = updates.select("vehicle_id", counts_from.alias("test_date"), event_struct(updates).alias("w"))
    state = state_at(placed, events, "vehicle_id", "test_date", "w")
    reg = distinct_rows(vehicles, "vehicle_id").select("vehicle_id", F.lit(True).alias("_stored"), *ATTRIBUTES)
    deleted = F.col("w.prio") == CHANGE_PRIORITY["D"]
    details = state.join(reg, "vehicle_id", "left").select(
        "vehicle_id", "test_date", F.coalesce(~deleted, "_stored", F.lit(False)).alias("registered"),
        *[F.when(F.col("w").isNull(), F.col(c)).when(~deleted, F.col(f"w.{c}")).alias(c) for c in ATTRIBUTES],
    )
    return placed.select("test_id", "vehicle_id", "test_date", "test_result").join(details, ["vehicle_id", "test_date"]).select(
        "test_id", "vehicle_id", "test_date", "test_result", "registered", *ATTRIBUTES
    )


def tests_with_details_at_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return details_at_test(*(read_input(spark, data_dir, name) for name in ("tests", "vehicles", "vehicle_updates")))
