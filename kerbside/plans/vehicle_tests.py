"""Questions joining the vehicle register to its tests.

One calibration vehicle holds about a tenth of all tests, so a plain join on
``vehicle_id`` would send that share of the tests to one task. Wherever the
answer allows, tests are first reduced per vehicle (a partial aggregation
inside every task); the register then meets one row per vehicle. Where every
test row must survive the join, the hot keys are salted (``salted_join``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.config import read_input
from kerbside.functions import dates
from kerbside.functions.text import clean_code, with_make_key
from kerbside.operators.aggregates import distinct_rows
from kerbside.operators.distribute import distribute, tasks_for
from kerbside.operators.joins import checked_broadcast, in_values, salted_join
from kerbside.plans.histories import by_vehicle_day, order_of

REGISTER_COLUMNS = ["vehicle_id", "make", "model", "colour", "fuel_type", "cylinder_capacity", "first_use_date"]


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_input(spark, data_dir, "vehicles"), read_input(spark, data_dir, "tests")


def register(vehicles: DataFrame) -> DataFrame:
    """The register with repeated rows collapsed: one row per vehicle."""
    return distinct_rows(vehicles, "vehicle_id")


def tested_ids(tests: DataFrame) -> DataFrame:
    """Distinct vehicle ids of the tests (each task dedupes before the shuffle)."""
    return tests.select("vehicle_id").distinct()


# --- per-make summary -----------------------------------------------------------

MAKE_TEST_SUMMARY_SQL = """
WITH v AS (SELECT DISTINCT * FROM vehicles)
SELECT v.make, count(DISTINCT v.vehicle_id) AS n_vehicles, count(*) AS n_tests,
       count(*) FILTER (WHERE t.test_result = 'P') AS n_pass,
       (count(*) FILTER (WHERE t.test_result = 'P'))::DOUBLE / count(*) AS pass_rate,
       avg(t.test_mileage) AS avg_mileage, min(t.test_date) AS first_test_date, max(t.test_date) AS last_test_date
FROM tests t JOIN v ON t.vehicle_id = v.vehicle_id
GROUP BY v.make
"""


def make_test_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    vehicles, tests = _inputs(spark, data_dir)
    per_vehicle = tests.groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("test_result") == "P").alias("np"),
        F.sum("test_mileage").alias("sm"),
        F.count("test_mileage").alias("cm"),
        F.min("test_date").alias("d0"),
        F.max("test_date").alias("d1"),
    )
    joined = register(vehicles).select("vehicle_id", "make").join(per_vehicle, "vehicle_id")
    return (
        joined.groupBy("make")
        .agg(
            F.count(F.lit(1)).alias("n_vehicles"),
            F.sum("n").cast("bigint").alias("n_tests"),
            F.sum("np").cast("bigint").alias("n_pass"),
            F.sum("sm").alias("_sm"),
            F.sum("cm").alias("_cm"),
            F.min("d0").alias("first_test_date"),
            F.max("d1").alias("last_test_date"),
        )
        .select(
            "make", "n_vehicles", "n_tests", "n_pass",
            (F.col("n_pass") / F.col("n_tests")).alias("pass_rate"),
            F.when(F.col("_cm") > 0, F.col("_sm") / F.col("_cm")).alias("avg_mileage"),
            "first_test_date", "last_test_date",
        )
    )


# --- row-level attachment -------------------------------------------------------

TESTS_WITH_VEHICLE_DETAILS_SQL = """
WITH v AS (SELECT DISTINCT * FROM vehicles)
SELECT t.test_id, t.vehicle_id, t.test_date, t.test_result, v.make, v.colour, v.fuel_type
FROM tests t LEFT JOIN v ON t.vehicle_id = v.vehicle_id
"""


def tests_with_vehicle_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every test with its vehicle's details; hot vehicles are salted over many tasks."""
    vehicles, tests = _inputs(spark, data_dir)
    details = register(vehicles).select("vehicle_id", "make", "colour", "fuel_type")
    slim = tests.select("test_id", "vehicle_id", "test_date", "test_result")
    return salted_join(slim, details, "vehicle_id", "left").select(
        "test_id", "vehicle_id", "test_date", "test_result", "make", "colour", "fuel_type"
    )


# --- membership -----------------------------------------------------------------

TESTED_VEHICLES_SQL = "SELECT * FROM vehicles WHERE vehicle_id IN (SELECT vehicle_id FROM tests)"


def tested_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    vehicles, tests = _inputs(spark, data_dir)
    return vehicles.join(tested_ids(tests), "vehicle_id", "left_semi")


UNTESTED_VEHICLES_SQL = """
SELECT DISTINCT vehicle_id, make, model, colour, fuel_type, first_use_date
FROM vehicles WHERE vehicle_id NOT IN (SELECT vehicle_id FROM tests)
"""


def untested_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    vehicles, tests = _inputs(spark, data_dir)
    return (
        register(vehicles)
        .join(tested_ids(tests), "vehicle_id", "left_anti")
        .select("vehicle_id", "make", "model", "colour", "fuel_type", "first_use_date")
    )


ORPHAN_TESTS_SQL = "SELECT * FROM tests WHERE vehicle_id NOT IN (SELECT vehicle_id FROM vehicles)"


def orphan_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tests of unregistered vehicles; a hot vehicle's tests are spread over several tasks."""
    vehicles, tests = _inputs(spark, data_dir)
    return salted_join(tests, vehicles.select("vehicle_id"), "vehicle_id", "left_anti").select(*tests.columns)


VEHICLE_TEST_COVERAGE_SQL = """
WITH v AS (SELECT DISTINCT vehicle_id FROM vehicles),
c AS (SELECT vehicle_id, count(*) AS n_tests, count(*) FILTER (WHERE test_result = 'P') AS n_pass
      FROM tests GROUP BY vehicle_id)
SELECT coalesce(v.vehicle_id, c.vehicle_id) AS vehicle_id, v.vehicle_id IS NOT NULL AS in_register,
       coalesce(c.n_tests, 0) AS n_tests, coalesce(c.n_pass, 0) AS n_pass
FROM v FULL JOIN c ON v.vehicle_id = c.vehicle_id
"""


def vehicle_test_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    vehicles, tests = _inputs(spark, data_dir)
    ids = vehicles.select("vehicle_id").distinct().withColumn("_in", F.lit(True))
    counts = tests.groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("n_tests"), F.count_if(F.col("test_result") == "P").alias("n_pass")
    )
    return ids.join(counts, "vehicle_id", "full").select(
        "vehicle_id",
        F.coalesce("_in", F.lit(False)).alias("in_register"),
        F.coalesce("n_tests", F.lit(0)).cast("bigint").alias("n_tests"),
        F.coalesce("n_pass", F.lit(0)).cast("bigint").alias("n_pass"),
    )


VEHICLES_WITH_HIGH_MILEAGE_FAIL_SQL = """
SELECT DISTINCT vehicle_id, make, model, colour FROM vehicles
WHERE vehicle_id IN (SELECT vehicle_id FROM tests WHERE test_result = 'F' AND test_mileage > 100000)
"""


def vehicles_with_high_mileage_fail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered vehicles with a failure above 100,000 miles: a correlated EXISTS.

    The optimizer turns the subquery into a left semi join; the failing
    vehicles are deduplicated first, so a vehicle with many such tests is one row.
    """
    vehicles, tests = _inputs(spark, data_dir)
    v = register(vehicles).alias("v")
    failed_high = tested_ids(tests.filter((F.col("test_result") == "F") & (F.col("test_mileage") > 100000)))
    hit = failed_high.alias("t").where(F.col("t.vehicle_id") == F.col("v.vehicle_id").outer())
    return v.filter(hit.exists()).select("vehicle_id", "make", "model", "colour")


# (make, model) pairs of interest; a null never matches.
MAKE_MODEL_PAIRS = [("HELFINVAN", "5S"), ("ULGALVIK", "JASRA"), ("LUMIÈRE", None)]

TESTS_FOR_MAKE_MODELS_SQL = """
WITH v AS (SELECT DISTINCT vehicle_id, make, model FROM vehicles
           WHERE (make = 'HELFINVAN' AND model = '5S') OR (make = 'ULGALVIK' AND model = 'JASRA')
              OR (make = 'LUMIÈRE' AND model = NULL))
SELECT v.make, v.model, count(*) AS n_tests, count(*) FILTER (WHERE t.test_result = 'P') AS n_pass,
       count(*) FILTER (WHERE t.test_result = 'F') AS n_fail
FROM v JOIN tests t ON v.vehicle_id = t.vehicle_id
GROUP BY v.make, v.model
"""


def tests_for_make_models(spark: SparkSession, data_dir: str, pairs=MAKE_MODEL_PAIRS) -> DataFrame:
    vehicles, tests = _inputs(spark, data_dir)
    matched = register(vehicles).filter(in_values([F.col("make"), F.col("model")], pairs))
    per_vehicle = tests.groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("test_result") == "P").alias("np"),
        F.count_if(F.col("test_result") == "F").alias("nf"),
    )
    return (
        matched.select("vehicle_id", "make", "model")
        .join(per_vehicle, "vehicle_id")
        .groupBy("make", "model")
        .agg(
            F.sum("n").cast("bigint").alias("n_tests"),
            F.sum("np").cast("bigint").alias("n_pass"),
            F.sum("nf").cast("bigint").alias("n_fail"),
        )
    )


# --- set operations -------------------------------------------------------------

ALL_VEHICLE_IDS_SQL = """
SELECT vehicle_id, CAST(count(DISTINCT src) AS INTEGER) AS sources FROM (
  SELECT vehicle_id, 1 AS src FROM vehicles UNION ALL
  SELECT vehicle_id, 2 FROM tests UNION ALL
  SELECT vehicle_id, 3 FROM vehicle_updates)
GROUP BY vehicle_id
"""


def all_vehicle_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ids of each table, unioned, then counted per id."""
    parts = [
        read_input(spark, data_dir, name).select("vehicle_id").distinct().withColumn("src", F.lit(i))
        for i, name in enumerate(["vehicles", "tests", "vehicle_updates"])
    ]
    unioned = parts[0].union(parts[1]).union(parts[2])
    return unioned.groupBy("vehicle_id").agg(F.count(F.lit(1)).cast("int").alias("sources"))


VEHICLES_FAILED_AND_PASSED_SQL = """
SELECT vehicle_id FROM tests WHERE test_result = 'F'
INTERSECT
SELECT vehicle_id FROM tests WHERE test_result = 'P'
"""


def vehicles_failed_and_passed(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_input(spark, data_dir, "tests")
    failed = t.filter(F.col("test_result") == "F").select("vehicle_id")
    passed = t.filter(F.col("test_result") == "P").select("vehicle_id")
    return failed.distinct().intersect(passed.distinct())  # one row per vehicle before the shuffle


VEHICLES_FAILED_NEVER_PASSED_SQL = """
SELECT vehicle_id FROM tests WHERE test_result = 'F'
EXCEPT
SELECT vehicle_id FROM tests WHERE test_result IN ('P', 'PRS')
"""


def vehicles_failed_never_passed(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_input(spark, data_dir, "tests")
    failed = t.filter(F.col("test_result") == "F").select("vehicle_id")
    passed = t.filter(F.col("test_result").isin("P", "PRS")).select("vehicle_id")
    return failed.distinct().subtract(passed.distinct())  # one row per vehicle before the shuffle


UNMATCHED_FAILURES_SQL = """
WITH t AS (SELECT DISTINCT * FROM tests)
SELECT vehicle_id, count(*) AS n_unmatched FROM (
  SELECT vehicle_id FROM t WHERE test_result = 'F'
  EXCEPT ALL
  SELECT vehicle_id FROM t WHERE test_result IN ('P', 'PRS'))
GROUP BY vehicle_id
"""


def unmatched_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bag difference of failures minus passes per vehicle.

    ``EXCEPT ALL`` keeps each id max(a - b, 0) times; counting a and b per
    vehicle gives that multiplicity directly, without replicating rows.
    """
    t = distinct_rows(read_input(spark, data_dir, "tests"), "test_id")
    counts = t.groupBy("vehicle_id").agg(
        F.count_if(F.col("test_result") == "F").alias("a"),
        F.count_if(F.col("test_result").isin("P", "PRS")).alias("b"),
    )
    return counts.select("vehicle_id", (F.col("a") - F.col("b")).alias("n_unmatched")).filter(
        F.col("n_unmatched") > 0
    )


# --- latest test and result histories ---------------------------------------------

LATEST_TEST_PER_VEHICLE_SQL = """
WITH t AS (SELECT DISTINCT * FROM tests)
SELECT vehicle_id, test_id, test_date, test_type, test_result, test_mileage, n_tests FROM (
  SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY test_date DESC, test_id DESC) AS rn,
         count(*) OVER (PARTITION BY vehicle_id) AS n_tests
  FROM t)
WHERE rn = 1
"""


def latest_tests(tests: DataFrame) -> DataFrame:
    """Per vehicle, its latest distinct test (by date, then id) and its number of tests."""
    t = distinct_rows(tests, "test_id")
    best = F.max(F.struct("test_date", "test_id", "test_type", "test_result", "test_mileage")).alias("b")
    return t.groupBy("vehicle_id").agg(best, F.count(F.lit(1)).alias("n_tests")).select(
        "vehicle_id", "b.test_id", "b.test_date", "b.test_type", "b.test_result", "b.test_mileage", "n_tests"
    )


def latest_test_per_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_tests(read_input(spark, data_dir, "tests"))


VEHICLE_LATEST_TEST_NESTED_SQL = """
WITH v AS (SELECT DISTINCT * FROM vehicles), t AS (SELECT DISTINCT * FROM tests),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY vehicle_id
                                                  ORDER BY test_date DESC, test_id DESC) AS rn FROM t) WHERE rn = 1)
SELECT v.vehicle_id, {'make': v.make, 'model': v.model, 'colour': v.colour} AS vehicle,
       {'test_id': l.test_id, 'test_date': l.test_date, 'test_result': l.test_result,
        'test_mileage': l.test_mileage} AS latest,
       l.test_result AS latest_result
FROM v JOIN l ON v.vehicle_id = l.vehicle_id
"""


def vehicle_latest_test_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    vehicles, tests = _inputs(spark, data_dir)
    latest = latest_tests(tests)
    joined = register(vehicles).join(latest, "vehicle_id")
    return joined.select(
        "vehicle_id",
        F.struct("make", "model", "colour").alias("vehicle"),
        F.struct("test_id", "test_date", "test_result", "test_mileage").alias("latest"),
        F.col("test_result").alias("latest_result"),
    )


VEHICLE_RESULT_HISTORY_SQL = """
WITH t AS (SELECT DISTINCT * FROM tests)
SELECT vehicle_id, list(test_result ORDER BY test_date, test_id) AS results,
       first(test_result ORDER BY test_date, test_id) AS first_result, CAST(count(*) AS INTEGER) AS n_results
FROM t GROUP BY vehicle_id
"""


def result_lists(tests: DataFrame) -> DataFrame:
    """Per vehicle, its distinct tests' results ordered by date then id."""
    t = distinct_rows(tests, "test_id")
    ordered = F.array_sort(F.collect_list(F.struct("test_date", "test_id", "test_result")))
    return t.groupBy("vehicle_id").agg(ordered.alias("_h")).select(
        "vehicle_id", F.transform("_h", lambda e: e["test_result"]).alias("results")
    )


def vehicle_result_history(spark: SparkSession, data_dir: str) -> DataFrame:
    lists = result_lists(read_input(spark, data_dir, "tests"))
    return lists.select(
        "vehicle_id", "results", F.col("results")[0].alias("first_result"), F.size("results").alias("n_results")
    )


def longest_run(values, target: str):
    """Length of the longest run of consecutive ``target`` elements of an array column."""
    start = F.struct(F.lit(0).alias("cur"), F.lit(0).alias("best"))

    def step(acc, x):
        cur = F.when(x == F.lit(target), acc["cur"] + 1).otherwise(F.lit(0))
        return F.struct(cur.alias("cur"), F.greatest(acc["best"], cur).alias("best"))

    return F.aggregate(values, start, step, lambda acc: acc["best"])


RESULT_HISTORY_MEASURES_SQL = """
WITH t AS (SELECT DISTINCT * FROM tests),
o AS (SELECT vehicle_id, test_result,
             row_number() OVER (PARTITION BY vehicle_id ORDER BY test_date, test_id) AS rn FROM t),
g AS (SELECT *, rn - row_number() OVER (PARTITION BY vehicle_id, test_result = 'F' ORDER BY rn) AS grp FROM o),
runs AS (SELECT vehicle_id, max(c) AS longest
         FROM (SELECT vehicle_id, grp, count(*) AS c FROM g WHERE test_result = 'F' GROUP BY vehicle_id, grp)
         GROUP BY vehicle_id),
l AS (SELECT vehicle_id, list(test_result ORDER BY rn) AS results FROM o GROUP BY vehicle_id)
SELECT l.vehicle_id, CAST(len(list_filter(results, lambda x: x = 'F')) AS INTEGER) AS n_fail,
       list_contains(results, 'ABA') AS any_abandoned,
       CAST(coalesce(runs.longest, 0) AS INTEGER) AS longest_fail_streak,
       list_transform(results, lambda x: lower(x)) AS results_lower
FROM l LEFT JOIN runs ON l.vehicle_id = runs.vehicle_id
"""


def result_history_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of each result list, computed with array functions and lambdas."""
    lists = result_lists(read_input(spark, data_dir, "tests"))
    r = F.col("results")
    return lists.select(
        "vehicle_id",
        F.size(F.filter(r, lambda x: x == "F")).alias("n_fail"),
        F.exists(r, lambda x: x == "ABA").alias("any_abandoned"),
        longest_run(r, "F").cast("int").alias("longest_fail_streak"),
        F.transform(r, lambda x: F.lower(x)).alias("results_lower"),
    )


# --- register attributes ---------------------------------------------------------

PARSE_FIRST_USE_DATE_SQL = """
WITH v AS (SELECT DISTINCT vehicle_id, first_use_date FROM vehicles),
p AS (SELECT *, trim(first_use_date) AS s FROM v)
SELECT vehicle_id, first_use_date,
  CASE WHEN regexp_matches(s, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_strptime(s, '%Y-%m-%d')::DATE
       WHEN regexp_matches(s, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$') THEN try_strptime(s, '%d/%m/%Y')::DATE END AS first_use,
  CASE WHEN s IS NULL OR s = '' THEN 'missing'
       WHEN regexp_matches(s, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND try_strptime(s, '%Y-%m-%d') IS NOT NULL THEN 'iso'
       WHEN regexp_matches(s, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$') AND try_strptime(s, '%d/%m/%Y') IS NOT NULL THEN 'dmy'
       ELSE 'invalid' END AS status
FROM p
"""


def with_first_use(vehicles: DataFrame) -> DataFrame:
    c = F.col("first_use_date")
    return vehicles.withColumn("first_use", dates.first_use(c)).withColumn("status", dates.first_use_status(c))


def parse_first_use_date(spark: SparkSession, data_dir: str) -> DataFrame:
    v = register(read_input(spark, data_dir, "vehicles")).select("vehicle_id", "first_use_date")
    return with_first_use(v).select("vehicle_id", "first_use_date", "first_use", "status")


COLOUR_FUEL_GRID_SQL = """
WITH v AS (SELECT DISTINCT vehicle_id, upper(trim(colour)) AS colour, fuel_type FROM vehicles),
c AS (SELECT DISTINCT colour FROM v WHERE colour IS NOT NULL),
f AS (SELECT DISTINCT fuel_type FROM v WHERE fuel_type IS NOT NULL)
SELECT c.colour, f.fuel_type, count(DISTINCT v.vehicle_id) AS n_vehicles
FROM c CROSS JOIN f LEFT JOIN v ON v.colour = c.colour AND v.fuel_type = f.fuel_type
GROUP BY c.colour, f.fuel_type
"""


def colour_fuel_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every colour with every fuel, zero counts included.

    Counts come from one aggregation; the grid is the product of two code
    lists (distinct values), whose sizes are checked before broadcasting.
    """
    v = read_input(spark, data_dir, "vehicles").select(
        "vehicle_id", clean_code(F.col("colour")).alias("colour"), "fuel_type"
    )
    counts = (
        v.filter(F.col("colour").isNotNull() & F.col("fuel_type").isNotNull())
        .groupBy("colour", "fuel_type")
        .agg(F.count_distinct("vehicle_id").alias("n_vehicles"))
    )
    colours = v.select("colour").filter(F.col("colour").isNotNull()).distinct()
    fuels = checked_broadcast(v.select("fuel_type").filter(F.col("fuel_type").isNotNull()).distinct())
    grid = colours.join(fuels, how="cross")
    return grid.join(counts, ["colour", "fuel_type"], "left").select(
        "colour", "fuel_type", F.coalesce("n_vehicles", F.lit(0)).cast("bigint").alias("n_vehicles")
    )


DISTINCT_MAKE_MODEL_SQL = "SELECT DISTINCT make, model FROM vehicles"


def distinct_make_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "vehicles").select("make", "model").distinct()


VEHICLE_ATTRIBUTES_UNPIVOT_SQL = """
WITH v AS (SELECT DISTINCT vehicle_id, make, model, colour, fuel_type FROM vehicles)
SELECT vehicle_id, 'make' AS attribute, make AS value FROM v UNION ALL
SELECT vehicle_id, 'model', model FROM v UNION ALL
SELECT vehicle_id, 'colour', colour FROM v UNION ALL
SELECT vehicle_id, 'fuel_type', fuel_type FROM v
"""


def vehicle_attributes_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    v = register(read_input(spark, data_dir, "vehicles"))
    return v.unpivot(["vehicle_id"], ["make", "model", "colour", "fuel_type"], "attribute", "value")


MAKE_KEY_SQL = "strip_accents(upper(regexp_replace(trim(make), ' {2,}', ' ', 'g')))"

MAKE_SPELLING_VARIANTS_SQL = f"""
SELECT {MAKE_KEY_SQL} AS make_key, CAST(count(DISTINCT make) AS INTEGER) AS n_variants,
       list_sort(list(DISTINCT make)) AS variants, count(DISTINCT vehicle_id) AS n_vehicles
FROM vehicles WHERE make IS NOT NULL GROUP BY 1
"""


def make_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spellings of each maker that differ only in case, spacing or accents."""
    v = read_input(spark, data_dir, "vehicles").filter(F.col("make").isNotNull()).select("vehicle_id", "make")
    keyed = with_make_key(v)
    return keyed.groupBy("make_key").agg(
        F.count_distinct("make").cast("int").alias("n_variants"),
        F.array_sort(F.collect_set("make")).alias("variants"),
        F.count_distinct("vehicle_id").alias("n_vehicles"),
    )


# --- age of vehicles at their tests ---------------------------------------------

FIRST_USE_SQL = """
CASE WHEN regexp_matches(trim(first_use_date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
     THEN try_strptime(trim(first_use_date), '%Y-%m-%d')::DATE
     WHEN regexp_matches(trim(first_use_date), '^[0-9]{2}/[0-9]{2}/[0-9]{4}$')
     THEN try_strptime(trim(first_use_date), '%d/%m/%Y')::DATE END
"""

ANNUAL_MILEAGE_SQL = f"""
WITH v AS (SELECT DISTINCT vehicle_id, {FIRST_USE_SQL} AS first_use FROM vehicles),
t AS (SELECT DISTINCT * FROM tests WHERE test_mileage IS NOT NULL AND test_mileage NOT IN (0, 999999))
SELECT t.test_id, t.vehicle_id, (t.test_date - v.first_use) / 365.25 AS age_years,
       CASE WHEN t.test_date - v.first_use > 0 THEN t.test_mileage / ((t.test_date - v.first_use) / 365.25) END
         AS annual_mileage
FROM t JOIN v ON t.vehicle_id = v.vehicle_id WHERE v.first_use IS NOT NULL
"""

FIRST_TIME_PASS_RATE_BY_MAKE_AGE_SQL = f"""
WITH v AS (SELECT DISTINCT vehicle_id, coalesce({MAKE_KEY_SQL}, 'UNKNOWN') AS make_key,
                  {FIRST_USE_SQL} AS first_use FROM vehicles),
t AS (SELECT DISTINCT * FROM tests WHERE test_type = 'NT'),
j AS (SELECT v.make_key, (t.test_date - v.first_use) / 365.25 AS age, t.test_result
      FROM t JOIN v ON t.vehicle_id = v.vehicle_id)
SELECT make_key,
       CASE WHEN age IS NULL THEN 'unknown' WHEN age < 3 THEN '0-3' WHEN age < 5 THEN '3-5'
            WHEN age < 10 THEN '5-10' WHEN age < 15 THEN '10-15' ELSE '15+' END AS age_band,
       count(*) AS n_tests, count(*) FILTER (WHERE test_result IN ('P', 'PRS')) AS n_first_pass,
       (count(*) FILTER (WHERE test_result IN ('P', 'PRS')))::DOUBLE / count(*) AS pass_rate
FROM j GROUP BY 1, 2
"""


def annual_mileage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Miles per year of age at each test, for vehicles with a parseable first use."""
    vehicles, tests = _inputs(spark, data_dir)
    parsed = with_first_use(register(vehicles).select("vehicle_id", "first_use_date")).filter(
        F.col("status").isin("iso", "dmy")
    ).select("vehicle_id", "first_use")
    usable = F.col("test_mileage").isNotNull() & ~F.col("test_mileage").isin(0, 999999)
    t = distinct_rows(tests.filter(usable), "test_id").select("test_id", "vehicle_id", "test_date", "test_mileage")
    joined = salted_join(t, parsed, "vehicle_id", "inner")
    age_days = F.datediff("test_date", "first_use")
    return joined.select(
        "test_id", "vehicle_id",
        (age_days / F.lit(365.25)).alias("age_years"),
        F.when(age_days > 0, F.col("test_mileage") / (age_days / F.lit(365.25))).alias("annual_mileage"),
    )


AGE_BANDS = [(3, "0-3"), (5, "3-5"), (10, "5-10"), (15, "10-15")]


def age_band(age):
    out = F.when(age.isNull(), F.lit("unknown"))
    for limit, label in AGE_BANDS:
        out = out.when(age < limit, F.lit(label))
    return out.otherwise(F.lit("15+"))


def first_time_pass_rate_by_make_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass rate of normal tests by make and age band.

    Tests are counted per (vehicle, test date) first, so the busiest vehicle
    reaches the register join as a row per calendar day, or a few for a very busy
    day. The tests' placement by vehicle and day serves the count too.
    """
    vehicles, tests = _inputs(spark, data_dir)
    reg = with_make_key(with_first_use(register(vehicles)).select("vehicle_id", "make", "first_use"), "UNKNOWN")
    normal = tests.filter(F.col("test_type") == "NT")
    t = by_vehicle_day(normal)
    per_day = t.groupBy("vehicle_id", *order_of(t)[:-1]).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("test_result").isin("P", "PRS")).alias("np")
    )
    tasks = max(tasks_for(normal), tasks_for(vehicles))
    joined = distribute(per_day, tasks, ["vehicle_id"]).join(distribute(reg, tasks, ["vehicle_id"]), "vehicle_id")
    banded = joined.select(
        "make_key",
        age_band(dates.age_years(F.col("test_date"), F.col("first_use"))).alias("age_band"),
        "n", "np",
    )
    return (
        banded.groupBy("make_key", "age_band")
        .agg(F.sum("n").cast("bigint").alias("n_tests"), F.sum("np").cast("bigint").alias("n_first_pass"))
        .withColumn("pass_rate", F.col("n_first_pass") / F.col("n_tests"))
    )


_TESTS_BY_AGE_SQL = f"""
WITH v AS (SELECT DISTINCT vehicle_id, {FIRST_USE_SQL} AS first_use FROM vehicles),
t AS (SELECT DISTINCT * FROM tests WHERE test_type = 'NT' AND test_result IN ('P', 'F', 'PRS')),
j AS (SELECT coalesce(nullif(upper(trim(postcode_area)), ''), 'UNKNOWN') AS area, t.test_result = 'F' AS failed,
             (t.test_date - v.first_use) / 365.25 AS age FROM t JOIN v ON t.vehicle_id = v.vehicle_id),
b AS (SELECT *, CASE WHEN age IS NULL THEN 'unknown' WHEN age < 3 THEN '0-3' WHEN age < 5 THEN '3-5'
                     WHEN age < 10 THEN '5-10' WHEN age < 15 THEN '10-15' ELSE '15+' END AS age_band FROM j),
r AS (SELECT age_band, count(*) AS n_tests, count(*) FILTER (WHERE failed) AS n_fail,
             (count(*) FILTER (WHERE failed))::DOUBLE / count(*) AS fail_rate FROM b GROUP BY 1)
"""
TESTS_PER_VEHICLE_AGE_BAND_SQL = _TESTS_BY_AGE_SQL + "SELECT * FROM r"
AREA_FAILURES_VS_EXPECTED_SQL = _TESTS_BY_AGE_SQL + """
SELECT area, count(*) AS n_tests, count(*) FILTER (WHERE failed) AS n_fail, sum(fail_rate) AS expected_fail,
       (count(*) FILTER (WHERE failed)) / nullif(sum(fail_rate), 0) AS fail_ratio
FROM b JOIN r ON b.age_band = r.age_band GROUP BY area
"""


def _judged_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normal tests with a verdict, counted by (area, age band), from counts per vehicle and day."""
    vehicles, tests = _inputs(spark, data_dir)
    area = F.coalesce(F.nullif(F.upper(F.trim("postcode_area")), F.lit("")), F.lit("UNKNOWN"))
    per_day = (
        tests.filter("test_type = 'NT' AND test_result IN ('P', 'F', 'PRS')")
        .select("test_id", "vehicle_id", "test_date", "test_result", area.alias("area"))
        .distinct()
        .groupBy("vehicle_id", "test_date", "area")
        .agg(F.count("*").alias("n_tests"), F.count_if(F.col("test_result") == "F").alias("n_fail"))
    )
    first_use = with_first_use(register(vehicles)).select("vehicle_id", "first_use")
    band = age_band(dates.age_years(F.col("test_date"), F.col("first_use")))
    return (
        per_day.join(first_use, "vehicle_id")
        .groupBy("area", band.alias("age_band"))
        .agg(F.sum("n_tests").alias("n_tests"), F.sum("n_fail").alias("n_fail"))
    )


def _fail_rates(by_age: DataFrame) -> DataFrame:
    found = by_age.groupBy("age_band").agg(F.sum("n_tests").alias("n_tests"), F.sum("n_fail").alias("n_fail"))
    return found.withColumn("fail_rate", F.col("n_fail") / F.col("n_tests"))


def tests_per_vehicle_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tests, failures and failure rate by the vehicle's age, over all makes."""
    return _fail_rates(_judged_by_age(spark, data_dir))


def area_failures_vs_expected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each area's failures beside those expected from the ages of the vehicles tested there."""
    by_age = _judged_by_age(spark, data_dir)
    rates = _fail_rates(by_age).select("age_band", "fail_rate")
    expected = F.sum(F.col("n_tests") * F.col("fail_rate"))
    return (
        by_age.join(rates, "age_band")
        .groupBy("area")
        .agg(F.sum("n_tests").alias("n_tests"), F.sum("n_fail").alias("n_fail"), expected.alias("expected_fail"))
        .withColumn("fail_ratio", F.try_divide("n_fail", "expected_fail"))
    )


NEXT_TEST_DUE_SQL = """
WITH v AS (SELECT DISTINCT vehicle_id, trim(first_use_date) AS s FROM vehicles),
p AS (SELECT vehicle_id,
        CASE WHEN regexp_matches(s, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_strptime(s, '%Y-%m-%d')::DATE
             WHEN regexp_matches(s, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$') THEN try_strptime(s, '%d/%m/%Y')::DATE
        END AS first_use FROM v),
lp AS (SELECT vehicle_id, max(test_date) AS last_pass_date FROM tests
       WHERE test_result IN ('P', 'PRS') GROUP BY vehicle_id),
d AS (SELECT p.vehicle_id, p.first_use, lp.last_pass_date,
        CASE WHEN lp.last_pass_date IS NOT NULL
             THEN CAST(lp.last_pass_date + INTERVAL 1 YEAR - INTERVAL 1 DAY AS DATE)
             ELSE CAST(p.first_use + INTERVAL 3 YEAR AS DATE) END AS next_due
      FROM p LEFT JOIN lp ON p.vehicle_id = lp.vehicle_id WHERE p.first_use IS NOT NULL)
SELECT *, next_due < DATE '2023-12-31' AS overdue FROM d
"""


def next_test_due(spark: SparkSession, data_dir: str) -> DataFrame:
    vehicles, tests = _inputs(spark, data_dir)
    reg = with_first_use(register(vehicles).select("vehicle_id", "first_use_date")).filter(
        F.col("first_use").isNotNull()
    )
    last_pass = (
        tests.filter(F.col("test_result").isin("P", "PRS"))
        .groupBy("vehicle_id")
        .agg(F.max("test_date").alias("last_pass_date"))
    )
    joined = reg.join(last_pass, "vehicle_id", "left")
    due = F.when(
        F.col("last_pass_date").isNotNull(), F.date_sub(dates.add_years(F.col("last_pass_date"), 1), 1)
    ).otherwise(dates.add_years(F.col("first_use"), 3))
    return joined.select(
        "vehicle_id", "first_use", "last_pass_date", due.alias("next_due"),
        (due < F.lit("2023-12-31").cast("date")).alias("overdue"),
    )
