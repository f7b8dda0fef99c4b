"""Each vehicle's tests in order: gaps, readings, episodes, retest chains.

Tests are taken once each (re-delivered repeats collapsed) and ordered per
vehicle by test date, then test id. Steps along that order use the prefix
operators of ``kerbside.operators.sequences``, which spread a busy vehicle's
history over its test days, and a very busy day over ranges of test ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside.config import read_input
from kerbside.operators.distribute import distribute, tasks_for
from kerbside.operators.sequences import join_groups, prefix_before, previous_row, with_pieces

# Most tests of one vehicle's day that one task orders.
DAY_ROWS = 1_000_000


def by_vehicle_day(tests: DataFrame) -> DataFrame:
    """Tests placed by (vehicle, test date), with repeats collapsed.

    A test's copies share vehicle and date, so collapsing them within this
    placement needs no further shuffle, and the day-split prefix windows
    downstream run on the same placement: the tests are shuffled once. If a
    vehicle has more than ``DAY_ROWS`` tests on a day, the column ``piece``
    divides them further. Larger tables get more tasks, not larger ones.
    """
    pieced = with_pieces(tests, ["vehicle_id", "test_date"], "test_id", DAY_ROWS)
    keys = ["vehicle_id", *order_of(pieced)]
    return distribute(pieced, tasks_for(tests), keys[:-1]).dropDuplicates(keys)


def order_of(tests: DataFrame) -> list[str]:
    """The order of a vehicle's tests; all but the last column divide them among tasks."""
    return ["test_date", *(c for c in tests.columns if c == "piece"), "test_id"]


def _distinct_tests(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int]:
    """Tests by vehicle and day, and the number of tasks that later steps over them need."""
    tests = read_input(spark, data_dir, "tests")
    return by_vehicle_day(tests), tasks_for(tests)


MILEAGE_BETWEEN_TESTS_SQL = """
WITH t AS (SELECT DISTINCT * FROM tests),
p AS (SELECT *, lag(test_id) OVER w AS prev_test_id, lag(test_date) OVER w AS prev_test_date,
             lag(test_mileage) OVER w AS prev_mileage
      FROM t WINDOW w AS (PARTITION BY vehicle_id ORDER BY test_date, test_id))
SELECT test_id, vehicle_id, test_date, prev_test_id, prev_test_date,
       CAST(test_date - prev_test_date AS INTEGER) AS days_since_prev,
       CAST(test_mileage AS BIGINT) - prev_mileage AS miles_since_prev
FROM p
"""


def mileage_between(tests: DataFrame, tasks: int | None = None) -> DataFrame:
    t = previous_row(tests, "vehicle_id", order_of(tests), ["test_mileage"], tasks=tasks)
    return t.select(
        "test_id", "vehicle_id", "test_date",
        F.col("prev.test_id").alias("prev_test_id"),
        F.col("prev.test_date").alias("prev_test_date"),
        F.datediff("test_date", "prev.test_date").alias("days_since_prev"),
        (F.col("test_mileage").cast("bigint") - F.col("prev.test_mileage")).alias("miles_since_prev"),
    )


def mileage_between_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    return mileage_between(*_distinct_tests(spark, data_dir))


ODOMETER_ROLLBACK_SQL = """
WITH t AS (SELECT DISTINCT * FROM tests WHERE test_mileage IS NOT NULL AND test_mileage NOT IN (0, 999999)),
p AS (SELECT *, lag(test_mileage) OVER (PARTITION BY vehicle_id ORDER BY test_date, test_id) AS prev FROM t)
SELECT vehicle_id, count(*) AS n_rollbacks, CAST(max(prev - test_mileage) AS INTEGER) AS max_drop,
       min(test_date) AS first_rollback_date
FROM p WHERE test_mileage < prev GROUP BY vehicle_id
"""


def odometer_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    usable = F.col("test_mileage").isNotNull() & ~F.col("test_mileage").isin(0, 999999)
    tests = read_input(spark, data_dir, "tests").filter(usable)
    t = by_vehicle_day(tests)
    p = previous_row(t, "vehicle_id", order_of(t), ["test_mileage"], tasks=tasks_for(tests))
    drops = p.filter(F.col("test_mileage") < F.col("prev.test_mileage")).select(
        "vehicle_id", "test_date", (F.col("prev.test_mileage") - F.col("test_mileage")).alias("drop")
    )
    return drops.groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("n_rollbacks"),
        F.max("drop").cast("int").alias("max_drop"),
        F.min("test_date").alias("first_rollback_date"),
    )


TEST_EPISODES_SQL = """
WITH t AS (SELECT DISTINCT * FROM tests),
g AS (SELECT *, CASE WHEN test_date - lag(test_date) OVER w > 30 THEN 1 ELSE 0 END AS brk
      FROM t WINDOW w AS (PARTITION BY vehicle_id ORDER BY test_date, test_id)),
e AS (SELECT *, sum(brk) OVER (PARTITION BY vehicle_id ORDER BY test_date, test_id) AS ep FROM g)
SELECT vehicle_id, min(test_date) AS episode_start, max(test_date) AS episode_end, count(*) AS n_tests,
       arg_max(test_result, (test_date, test_id)) AS last_result
FROM e GROUP BY vehicle_id, ep
"""


def test_episodes(spark: SparkSession, data_dir: str, gap_days: int = 30) -> DataFrame:
    """Runs of a vehicle's tests with no gap over ``gap_days``.

    Gaps are whole days, so tests are first reduced to one row per (vehicle,
    day); the episode windows then run over at most one row per calendar day.
    """
    t, tasks = _distinct_tests(spark, data_dir)
    days = t.groupBy("vehicle_id", "test_date").agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.struct("test_id", "test_result")).alias("last"),
    )
    days = distribute(days, tasks, ["vehicle_id"])
    w = Window.partitionBy("vehicle_id").orderBy("test_date")
    gap = F.datediff("test_date", F.lag("test_date").over(w))
    marked = days.withColumn("_brk", F.when(gap > gap_days, 1).otherwise(0))
    numbered = marked.withColumn("_ep", F.sum("_brk").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("vehicle_id", "_ep").agg(
        F.min("test_date").alias("episode_start"),
        F.max("test_date").alias("episode_end"),
        F.sum("n").cast("bigint").alias("n_tests"),
        F.max(F.struct("test_date", "last")).alias("_end"),
    ).select("vehicle_id", "episode_start", "episode_end", "n_tests", F.col("_end.last.test_result").alias("last_result"))


RETEST_AFTER_FAILURE_ASOF_SQL = """
WITH t AS (SELECT DISTINCT * FROM tests),
r AS (SELECT * FROM t WHERE test_type = 'RT'),
c AS (SELECT r.test_id AS retest_id, f.test_id AS fail_test_id, f.test_date AS fail_date,
             row_number() OVER (PARTITION BY r.test_id ORDER BY f.test_date DESC, f.test_id DESC) AS rn
      FROM r JOIN t f ON f.vehicle_id = r.vehicle_id AND f.test_result = 'F'
        AND (f.test_date < r.test_date OR (f.test_date = r.test_date AND f.test_id < r.test_id))
        AND f.test_date >= r.test_date - INTERVAL 30 DAY)
SELECT r.test_id AS retest_id, r.vehicle_id, r.test_date AS retest_date, c.fail_test_id, c.fail_date,
       CAST(r.test_date - c.fail_date AS INTEGER) AS days_after
FROM r LEFT JOIN c ON c.retest_id = r.test_id AND c.rn = 1
"""


def retest_after_failure_asof(spark: SparkSession, data_dir: str, within_days: int = 30) -> DataFrame:
    """As-of join: each retest to the vehicle's latest failure before it, if recent enough.

    The latest earlier failure is the running max of failure (date, id)
    structs over the preceding tests; no pairs of tests are formed.
    """
    t, tasks = _distinct_tests(spark, data_dir)
    fail = F.when(F.col("test_result") == "F", F.struct("test_date", "test_id"))
    p = prefix_before(t, "vehicle_id", order_of(t), {"last_fail": ("max", fail)}, tasks=tasks)
    r = p.filter(F.col("test_type") == "RT")
    recent = F.col("last_fail").isNotNull() & (
        F.datediff("test_date", "last_fail.test_date") <= within_days
    )
    return r.select(
        F.col("test_id").alias("retest_id"),
        "vehicle_id",
        F.col("test_date").alias("retest_date"),
        F.when(recent, F.col("last_fail.test_id")).alias("fail_test_id"),
        F.when(recent, F.col("last_fail.test_date")).alias("fail_date"),
        F.when(recent, F.datediff("test_date", "last_fail.test_date")).alias("days_after"),
    )


RETEST_CHAIN_RESOLUTION_SQL = """
WITH t AS (SELECT DISTINCT * FROM tests),
p AS (SELECT *, CASE WHEN test_type = 'RT' AND lag(test_result) OVER w = 'F' THEN 0 ELSE 1 END AS is_root
      FROM t WINDOW w AS (PARTITION BY vehicle_id ORDER BY test_date, test_id)),
c AS (SELECT *, sum(is_root) OVER (PARTITION BY vehicle_id ORDER BY test_date, test_id) AS chain FROM p)
SELECT arg_min(test_id, (test_date, test_id)) AS root_test_id, vehicle_id,
       CAST(count(*) AS INTEGER) AS chain_length,
       arg_max(test_result, (test_date, test_id)) AS final_result,
       CAST(max(test_date) - min(test_date) AS INTEGER) AS days_to_resolution
FROM c GROUP BY vehicle_id, chain HAVING count(*) >= 2
"""


def retest_chain_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chains of failures and retests; each test's parent is its predecessor.

    A retest whose preceding test failed continues that test's chain; any
    other test starts a chain. Chains are numbered by a running count of
    starts in one pass over the (vehicle, day) placement: inside a day the
    predecessor and the running count come from a window over that day's
    tests; across days, one summary row per day carries the day's last result
    and its number of starts, and a window over those rows gives each day the
    previous day's last result and the starts before it.
    """
    t, tasks = _distinct_tests(spark, data_dir)
    day = order_of(t)[:-1]
    in_day = Window.partitionBy("vehicle_id", *day).orderBy("test_id")
    rows = t.select(
        "test_id", "vehicle_id", *day, "test_type", "test_result",
        F.row_number().over(in_day).alias("_pos"),
        F.lag("test_result").over(in_day).alias("_prev_in_day"),
    )
    is_retest = F.col("test_type") == "RT"
    rows = rows.withColumn(
        "_root_in", ~(is_retest & F.coalesce(F.col("_prev_in_day") == "F", F.lit(False)))
    )
    inner_root = F.when(F.col("_pos") > 1, F.col("_root_in").cast("long")).otherwise(0)
    rows = rows.withColumn("_inner_so_far", F.sum(inner_root).over(in_day.rowsBetween(Window.unboundedPreceding, 0)))
    days = rows.groupBy("vehicle_id", *day).agg(
        F.max_by("test_result", "test_id").alias("_last_result"),
        F.min_by("test_type", "test_id").alias("_first_type"),
        F.count_if((F.col("_pos") > 1) & F.col("_root_in")).alias("_inner_roots"),
    )
    days = distribute(days, tasks, ["vehicle_id"])
    by_day = Window.partitionBy("vehicle_id").orderBy(*day)
    prev_last = F.lag("_last_result").over(by_day)
    days = days.withColumn(
        "_root_first", ~((F.col("_first_type") == "RT") & F.coalesce(prev_last == "F", F.lit(False)))
    ).withColumn("_day_roots", F.col("_inner_roots") + F.col("_root_first").cast("long"))
    days = days.select(
        "vehicle_id", *day, "_root_first",
        F.coalesce(F.sum("_day_roots").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(
            "_roots_before"
        ),
    )
    joined = join_groups(rows, days, ["vehicle_id", *day], tasks)
    chained = joined.withColumn(
        "_chain", F.col("_roots_before") + F.col("_root_first").cast("long") + F.col("_inner_so_far")
    )
    return (
        chained.groupBy("vehicle_id", "_chain")
        .agg(
            F.min(F.struct("test_date", "test_id")).alias("_first"),
            F.max(F.struct("test_date", "test_id", "test_result")).alias("_last"),
            F.count(F.lit(1)).cast("int").alias("chain_length"),
        )
        .filter(F.col("chain_length") >= 2)
        .select(
            F.col("_first.test_id").alias("root_test_id"),
            "vehicle_id",
            "chain_length",
            F.col("_last.test_result").alias("final_result"),
            F.datediff("_last.test_date", "_first.test_date").alias("days_to_resolution"),
        )
    )


AREA_RETEST_RATE_SQL = """
WITH t AS (SELECT DISTINCT * FROM tests),
n AS (SELECT *, lead(test_type) OVER w AS next_type, lead(test_date) OVER w AS next_date
      FROM t WINDOW w AS (PARTITION BY vehicle_id ORDER BY test_date, test_id)),
f AS (SELECT postcode_area,
             next_type = 'RT' AND next_date - test_date <= 30 AS retested
      FROM n WHERE test_type = 'NT' AND test_result = 'F')
SELECT postcode_area, count(*) AS n_failures, count(*) FILTER (WHERE retested) AS n_retested,
       (count(*) FILTER (WHERE retested))::DOUBLE / count(*) AS retest_rate
FROM f GROUP BY postcode_area
"""


def area_retest_rate(spark: SparkSession, data_dir: str, within_days: int = 30) -> DataFrame:
    """Per postcode area (as stored) of failed normal tests: how many were retested in time.

    A failure counts as retested when the vehicle's next test is a retest
    within ``within_days``. Each retest finds its preceding test with the
    prefix operator; the failures it follows are counted by their own area.
    """
    t, tasks = _distinct_tests(spark, data_dir)
    p = previous_row(t, "vehicle_id", order_of(t), ["test_type", "test_result", "postcode_area"], tasks=tasks)
    retests = p.filter(
        (F.col("test_type") == "RT")
        & (F.col("prev.test_type") == "NT")
        & (F.col("prev.test_result") == "F")
        & (F.datediff("test_date", "prev.test_date") <= within_days)
    ).groupBy(F.col("prev.postcode_area").alias("postcode_area")).agg(F.count(F.lit(1)).alias("n_retested"))
    failures = t.filter((F.col("test_type") == "NT") & (F.col("test_result") == "F")).groupBy("postcode_area").agg(
        F.count(F.lit(1)).alias("n_failures")
    )
    on = failures["postcode_area"].eqNullSafe(retests["postcode_area"])
    return failures.join(retests, on, "left").select(
        failures["postcode_area"],
        "n_failures",
        F.coalesce("n_retested", F.lit(0)).cast("bigint").alias("n_retested"),
        (F.coalesce("n_retested", F.lit(0)) / F.col("n_failures")).alias("retest_rate"),
    )
