"""What a vehicle's age and other attributes tell of its mileage, its failures and its removal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside.config import read_input
from kerbside.functions import dates
from kerbside.functions.text import clean_code, with_make_key
from kerbside.operators.aggregates import distinct_rows
from kerbside.operators.joins import salted_join
from kerbside.plans.register import CHANGE_PRIORITY, VEHICLE_HISTORY_VERSIONS_SQL, event_struct
from kerbside.plans.test_reports import mileage_band
from kerbside.plans.vehicle_tests import FIRST_USE_SQL, MAKE_KEY_SQL, age_band, register


def _whole_years_sql(later: str, earlier: str) -> str:
    years = f"(year({later}) - year({earlier}))"
    return f"({years} - CASE WHEN {earlier} + to_years({years}::INTEGER) > {later} THEN 1 ELSE 0 END)::INTEGER"


# Every vehicle's state at every midnight of the year, by brute force.
FLEET_ATTRITION_BY_AGE_SQL = VEHICLE_HISTORY_VERSIONS_SQL.split("x AS (")[0] + f"""
x AS (SELECT vehicle_id, coalesce(changed_at, TIMESTAMP '0001-01-01') AS since, prio, {FIRST_USE_SQL} AS first_use
      FROM (SELECT * FROM i UNION ALL SELECT * FROM e)),
d AS (SELECT unnest(generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2024-01-01', INTERVAL 1 DAY)) AS day),
k AS (SELECT vehicle_id, day FROM (SELECT DISTINCT vehicle_id FROM x) CROSS JOIN d),
s AS (SELECT k.vehicle_id, day, coalesce(prio <> 3, false) AS held, first_use
      FROM k ASOF LEFT JOIN x ON k.vehicle_id = x.vehicle_id AND k.day >= x.since),
n AS (SELECT *, lead(held) OVER (PARTITION BY vehicle_id ORDER BY day) AS held_next FROM s),
a AS (SELECT {_whole_years_sql('day', 'first_use')} AS age_years, count(*) AS vehicle_days, count(*) FILTER (WHERE NOT held_next) AS n_removed
      FROM n WHERE held AND first_use <= day AND day < TIMESTAMP '2024-01-01' GROUP BY 1)
SELECT *, 365 * n_removed / vehicle_days AS removal_rate,
       exp(-sum(365 * n_removed / vehicle_days) OVER (ORDER BY age_years)) AS share_left FROM a
"""


def attrition_by_age(vehicles: DataFrame, updates: DataFrame, first: str, last: str) -> DataFrame:
    """Vehicle days, removals and the share of vehicles left by age, over the days ``first`` to ``last``.

    Only the last event before each midnight matters, so a vehicle has at most one
    state a day, and each state is counted by the days and birthdays it spans.
    """
    at = F.col("changed_at")
    midnight = F.date_add(at.cast("date"), F.when(at > F.date_trunc("day", at), 1).otherwise(0))
    events = updates.groupBy("vehicle_id", midnight.alias("since")).agg(F.max(event_struct(updates)).alias("w")).select(
        "vehicle_id", "since", (F.col("w.prio") == CHANGE_PRIORITY["D"]).alias("gone"), "w.first_use_date"
    )
    start = F.lit("0001-01-01").cast("date")
    states = register(vehicles).select("vehicle_id", start.alias("since"), F.lit(False).alias("gone"), "first_use_date").unionByName(events)
    order = Window.partitionBy("vehicle_id").orderBy("since")
    begin, end = F.lit(first).cast("date"), F.lit(last).cast("date")
    until = F.date_sub(F.col("next"), 1)
    spans = (
        states.select(
            "*", F.lead("since").over(order).alias("next"), F.lead("gone").over(order).alias("gone_next"),
            dates.first_use(F.col("first_use_date")).alias("first_use"),
        )
        .filter(~F.col("gone") & F.col("first_use").isNotNull())
        .select(
            "first_use", F.greatest("since", "first_use", begin).alias("a"), F.least(until, end).alias("b"),
            (F.col("gone_next") & (until <= end)).alias("removed"),
        )
        .filter("a <= b")
    )
    oldest = dates.whole_years(F.col("b"), F.col("first_use"))
    ages = spans.select("*", oldest.alias("oldest"), F.explode(F.sequence(dates.whole_years(F.col("a"), F.col("first_use")), oldest)).alias("age_years"))
    birthday, following = (F.add_months("first_use", 12 * (F.col("age_years") + n)) for n in (0, 1))
    days = F.datediff(F.least("b", F.date_sub(following, 1)), F.greatest("a", birthday)) + 1
    by_age = ages.groupBy("age_years").agg(
        F.sum(days).alias("vehicle_days"), F.count_if(F.col("removed") & (F.col("age_years") == F.col("oldest"))).alias("n_removed")
    )
    # One row per age: the window is small.
    rated = by_age.withColumn("removal_rate", 365 * F.col("n_removed") / F.col("vehicle_days"))
    return rated.withColumn("share_left", F.exp(-F.sum("removal_rate").over(Window.orderBy("age_years"))))


def fleet_attrition_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fast vehicles of each age left the register in 2023, and what share of new ones would remain."""
    vehicles, updates = (read_input(spark, data_dir, t) for t in ("vehicles", "vehicle_updates"))
    return attrition_by_age(vehicles, updates, "2023-01-01", "2023-12-31")


MILEAGE_OUTLIERS_FOR_AGE_SQL = f"""
WITH v AS (SELECT DISTINCT vehicle_id, {FIRST_USE_SQL} AS first_use FROM vehicles),
t AS (SELECT DISTINCT * FROM tests WHERE test_mileage NOT IN (0, 999999)),
j AS (SELECT test_id, t.vehicle_id, test_mileage, {_whole_years_sql('test_date', 'first_use')} AS age_years
      FROM t JOIN v ON t.vehicle_id = v.vehicle_id WHERE first_use <= test_date),
e AS (SELECT *, median(test_mileage) OVER (PARTITION BY age_years) AS expected FROM j),
s AS (SELECT *, median(abs(test_mileage - expected)) OVER (PARTITION BY age_years) AS spread FROM e)
SELECT test_id, vehicle_id, test_mileage, age_years, expected, (test_mileage - expected) / spread AS score
FROM s WHERE spread > 0 AND abs(test_mileage - expected) > 5 * spread
"""


def mileage_outliers_for_age(spark: SparkSession, data_dir: str, spreads: float = 5) -> DataFrame:
    """Tests whose reading lies over ``spreads`` median deviations from the median for the vehicle's age.

    Both medians are exact and come from counts per age and reading, of which there are
    at most as many as an odometer can show.
    """
    usable = F.col("test_mileage").isNotNull() & ~F.col("test_mileage").isin(0, 999999)
    tests = distinct_rows(read_input(spark, data_dir, "tests").filter(usable), "test_id")
    used = register(read_input(spark, data_dir, "vehicles")).select("vehicle_id", dates.first_use(F.col("first_use_date")).alias("first_use"))
    joined = salted_join(tests.select("test_id", "vehicle_id", "test_date", "test_mileage"), used.filter("first_use IS NOT NULL"), "vehicle_id")
    aged = joined.filter("first_use <= test_date").select(
        "test_id", "vehicle_id", "test_mileage", dates.whole_years(F.col("test_date"), F.col("first_use")).alias("age_years")
    )
    counts = aged.groupBy("age_years", "test_mileage").agg(F.count("*").alias("n"))
    middle = counts.groupBy("age_years").agg(F.percentile("test_mileage", F.lit(0.5), F.col("n")).alias("expected"))
    distance = F.abs(F.col("test_mileage") - F.col("expected"))
    spread = counts.join(middle, "age_years").groupBy("age_years", "expected").agg(F.percentile(distance, F.lit(0.5), F.col("n")).alias("spread"))
    # One row per age in years, so the broadcast is small at any scale.
    return aged.join(F.broadcast(spread.filter("spread > 0")), "age_years").filter(distance > spreads * F.col("spread")).select(
        "test_id", "vehicle_id", "test_mileage", "age_years", "expected", ((F.col("test_mileage") - F.col("expected")) / F.col("spread")).alias("score")
    )


FACTORS = ["make", "model", "colour", "fuel_type", "postcode_area", "test_class", "age_band", "mileage_band"]
FAILURE_FACTORS_SQL = f"""
WITH v AS (SELECT DISTINCT vehicle_id, {MAKE_KEY_SQL} AS make, upper(trim(model)) AS model, upper(trim(colour)) AS colour,
                  upper(trim(fuel_type)) AS fuel_type, {FIRST_USE_SQL} AS first_use FROM vehicles),
t AS (SELECT DISTINCT * FROM tests WHERE test_type = 'NT' AND test_result IN ('P', 'F', 'PRS')),
j AS (SELECT make, model, colour, fuel_type, upper(trim(postcode_area)) AS postcode_area, test_class::VARCHAR AS test_class,
             (test_date - first_use) / 365.25 AS age, test_mileage AS m, test_result = 'F' AS failed FROM t JOIN v ON t.vehicle_id = v.vehicle_id),
b AS (SELECT *, CASE WHEN age IS NULL THEN 'unknown' WHEN age < 3 THEN '0-3' WHEN age < 5 THEN '3-5' WHEN age < 10 THEN '5-10'
                     WHEN age < 15 THEN '10-15' ELSE '15+' END AS age_band,
             CASE WHEN m IS NULL THEN 'unknown' WHEN m < 30000 THEN 'under 30k' WHEN m < 60000 THEN '30k-60k' WHEN m < 100000 THEN '60k-100k'
                  WHEN m < 150000 THEN '100k-150k' ELSE '150k+' END AS mileage_band FROM j),
l AS ({' UNION ALL '.join(f"SELECT '{f}' AS factor, coalesce({f}, '') AS level, failed FROM b" for f in FACTORS)}),
c AS (SELECT factor, level, count(*) AS n, count(*) FILTER (WHERE failed) AS f FROM l GROUP BY 1, 2),
w AS (SELECT *, sum(n) OVER (PARTITION BY factor) AS nn, sum(f) OVER (PARTITION BY factor) AS ff FROM c),
s AS (SELECT factor, count(*)::INTEGER AS n_levels,
             sum(coalesce((f - n * ff / nn) ** 2 / nullif(n * ff / nn, 0), 0)
               + coalesce((n - f - n * (nn - ff) / nn) ** 2 / nullif(n * (nn - ff) / nn, 0), 0)) AS chi_square FROM w GROUP BY factor)
SELECT factor, n_levels, chi_square, chi_square / nullif(n_levels - 1, 0) AS strength FROM s
"""


def failure_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly each attribute of vehicle and test is tied to failing, by a chi-square test.

    Tests are counted per vehicle and day before they meet the register, so a vehicle
    with very many tests brings few rows.
    """
    tests = read_input(spark, data_dir, "tests").filter("test_type = 'NT' AND test_result IN ('P', 'F', 'PRS')")
    of_test = {
        "postcode_area": clean_code(F.col("postcode_area")), "test_class": F.col("test_class").cast("string"),
        "mileage_band": mileage_band(F.col("test_mileage")),
    }
    per_day = distinct_rows(tests, "test_id").groupBy("vehicle_id", "test_date", *(c.alias(n) for n, c in of_test.items())).agg(
        F.count("*").alias("n"), F.count_if(F.col("test_result") == "F").alias("f")
    )
    vehicles = with_make_key(register(read_input(spark, data_dir, "vehicles"))).select(
        "vehicle_id", F.col("make_key").alias("make"), *(clean_code(F.col(c)).alias(c) for c in ("model", "colour", "fuel_type")),
        dates.first_use(F.col("first_use_date")).alias("first_use"),
    )
    examples = per_day.join(vehicles, "vehicle_id").withColumn("age_band", age_band(dates.age_years(F.col("test_date"), F.col("first_use"))))
    levels = (
        examples.unpivot(["n", "f"], FACTORS, "factor", "level")
        .groupBy("factor", F.coalesce("level", F.lit("")).alias("level"))
        .agg(F.sum("n").alias("n"), F.sum("f").alias("f"))
    )
    # With two outcomes, both terms of a level add up to (f - n F / N)^2 N^2 / (n F (N - F)).
    n, f = F.sum("n").cast("double"), F.sum("f").cast("double")
    spread = F.sum(F.col("f").cast("double") * F.col("f") / F.col("n")) - f * f / n
    chi_square = F.when(f * (n - f) > 0, n * n / (f * (n - f)) * F.greatest(spread, F.lit(0.0))).otherwise(0.0)
    found = levels.groupBy("factor").agg(F.count("*").cast("int").alias("n_levels"), chi_square.alias("chi_square"))
    return found.withColumn("strength", F.try_divide("chi_square", F.col("n_levels") - 1))
