"""Reports over the tests table: bands, codes, calendars, rankings and pages.

Most reports count rows per group; Spark pre-aggregates inside every task, so
skewed groups (a busy postcode area, the calibration vehicle) cost no more than
others. Each report has DuckDB SQL beside it that states the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside.config import read_input
from kerbside.functions import dates
from kerbside.functions.text import area_key
from kerbside.operators.aggregates import distinct_rows
from kerbside.sources.files import values


def _tests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "tests")


def _distinct_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_rows(_tests(spark, data_dir), "test_id")


# --- mileage bands -----------------------------------------------------------

MILEAGE_BANDS_SQL = """
SELECT band, count(*) AS n_tests, count(*) FILTER (WHERE test_result = 'F') AS n_fail,
       (count(*) FILTER (WHERE test_result = 'F'))::DOUBLE / count(*) AS fail_rate
FROM (SELECT test_result,
        CASE WHEN test_mileage IS NULL THEN 'unknown'
             WHEN test_mileage < 30000 THEN 'under 30k'
             WHEN test_mileage < 60000 THEN '30k-60k'
             WHEN test_mileage < 100000 THEN '60k-100k'
             WHEN test_mileage < 150000 THEN '100k-150k'
             ELSE '150k+' END AS band
      FROM tests)
GROUP BY band
"""


def mileage_band(m) -> F.Column:
    return (
        F.when(m.isNull(), "unknown")
        .when(m < 30000, "under 30k")
        .when(m < 60000, "30k-60k")
        .when(m < 100000, "60k-100k")
        .when(m < 150000, "100k-150k")
        .otherwise("150k+")
    )


def mileage_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tests(spark, data_dir)
    return (
        t.groupBy(mileage_band(F.col("test_mileage")).alias("band"))
        .agg(F.count(F.lit(1)).alias("n_tests"), F.count_if(F.col("test_result") == "F").alias("n_fail"))
        .withColumn("fail_rate", F.col("n_fail").cast("double") / F.col("n_tests"))
    )


# --- result codes --------------------------------------------------------------

RESULT_LABELS_SQL = """
SELECT test_type,
       CASE WHEN test_result IN ('P', 'PRS') THEN 'PASS' WHEN test_result = 'F' THEN 'FAIL' ELSE 'OTHER' END AS label,
       count(*) AS n_tests
FROM tests GROUP BY ALL
"""


def result_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    r = F.col("test_result")
    label = F.when(r.isin("P", "PRS"), "PASS").when(r == "F", "FAIL").otherwise("OTHER")
    return _tests(spark, data_dir).groupBy("test_type", label.alias("label")).agg(F.count(F.lit(1)).alias("n_tests"))


# Result codes and their descriptions.
RESULT_CODES = [
    ("P", "Pass"),
    ("F", "Fail"),
    ("PRS", "Pass after rectification"),
    ("ABA", "Abandoned"),
]

RESULT_CODE_LOOKUP_SQL = """
SELECT l.description AS result_description, count(*) AS n_tests
FROM tests t JOIN (VALUES ('P', 'Pass'), ('F', 'Fail'), ('PRS', 'Pass after rectification'),
                          ('ABA', 'Abandoned')) l(code, description)
  ON t.test_result = l.code
GROUP BY 1
"""


def result_code_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per result description; the four-row literal lookup is broadcast."""
    lookup = values(spark, RESULT_CODES, "code string, description string")
    per_code = _tests(spark, data_dir).groupBy("test_result").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_code.join(F.broadcast(lookup), per_code["test_result"] == lookup["code"], "inner")
        .groupBy(F.col("description").alias("result_description"))
        .agg(F.sum("n").cast("bigint").alias("n_tests"))
    )


MONTHLY_RESULTS_PIVOT_SQL = """
SELECT strftime(test_date, '%Y-%m') AS month,
       count(*) FILTER (WHERE test_result = 'P') AS n_p,
       count(*) FILTER (WHERE test_result = 'F') AS n_f,
       count(*) FILTER (WHERE test_result = 'PRS') AS n_prs,
       count(*) FILTER (WHERE test_result = 'ABA') AS n_aba,
       count(*) FILTER (WHERE test_result IS NULL OR test_result NOT IN ('P', 'F', 'PRS', 'ABA')) AS n_other
FROM tests GROUP BY 1
"""

PIVOT_CODES = ["P", "F", "PRS", "ABA", "OTHER"]


def monthly_results_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    r = F.col("test_result")
    code = F.when(r.isin(*PIVOT_CODES[:-1]), r).otherwise(F.lit("OTHER"))
    wide = (
        _tests(spark, data_dir)
        .select(dates.month_label(F.col("test_date")).alias("month"), code.alias("code"))
        .groupBy("month")
        .pivot("code", PIVOT_CODES)
        .count()
    )
    return wide.select(
        "month", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(f"n_{c.lower()}") for c in PIVOT_CODES]
    )


RESULTS_GROUPING_SETS_SQL = """
SELECT test_type, test_result, CAST(grouping(test_type, test_result) AS INTEGER) AS grouping_level,
       count(*) AS n_tests
FROM tests
GROUP BY GROUPING SETS ((test_type, test_result), (test_type), (test_result), ())
"""


def results_grouping_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs, each column alone and the total in one pass (a cube of two columns)."""
    return (
        _tests(spark, data_dir)
        .cube("test_type", "test_result")
        .agg(F.grouping_id().cast("int").alias("grouping_level"), F.count(F.lit(1)).alias("n_tests"))
    )


# --- mileage -------------------------------------------------------------------

TESTS_ABOVE_AVERAGE_MILEAGE_SQL = """
SELECT postcode_area, count(*) AS n_above, (SELECT avg(test_mileage) FROM tests) AS avg_mileage
FROM tests
WHERE test_mileage > (SELECT avg(test_mileage) FROM tests)
GROUP BY postcode_area
"""


def tests_above_average_mileage(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tests(spark, data_dir)
    average = t.agg(F.avg("test_mileage")).scalar()
    return (
        t.filter(F.col("test_mileage") > average)
        .groupBy("postcode_area")
        .agg(F.count(F.lit(1)).alias("n_above"))
        .withColumn("avg_mileage", average)
    )


# Named mileage ranges (name, low, high), bounds inclusive; ranges may overlap.
MILEAGE_RANGES = [
    ("nearly new", 0, 9999),
    ("low", 0, 49999),
    ("middle", 40000, 149999),
    ("high", 150000, 999998),
]

MILEAGE_BAND_RANGE_JOIN_SQL = """
WITH ranges(range_name, low, high) AS (VALUES ('nearly new', 0, 9999), ('low', 0, 49999),
                                              ('middle', 40000, 149999), ('high', 150000, 999998))
SELECT r.range_name, count(t.test_mileage) AS n_tests,
       count(t.test_mileage) FILTER (WHERE t.test_result = 'F') AS n_fail
FROM ranges r LEFT JOIN tests t ON t.test_mileage BETWEEN r.low AND r.high
GROUP BY r.range_name
"""


def mileage_band_range_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range join of tests to a literal table of overlapping ranges.

    Tests are first counted per distinct reading (a partial aggregate bounded by
    the mileage domain); only those counts meet the four broadcast ranges in a
    nested-loop join, then zero rows are added for ranges no test reached.
    """
    ranges = values(spark, MILEAGE_RANGES, "range_name string, low int, high int")
    per_reading = (
        _tests(spark, data_dir)
        .filter(F.col("test_mileage").isNotNull())
        .groupBy("test_mileage")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("test_result") == "F").alias("nf"))
    )
    b = F.broadcast(ranges)
    joined = per_reading.join(b, (per_reading["test_mileage"] >= b["low"]) & (per_reading["test_mileage"] <= b["high"]))
    counts = joined.groupBy("range_name").agg(F.sum("n").alias("n_tests"), F.sum("nf").alias("n_fail"))
    return F.broadcast(ranges.select("range_name")).join(counts, "range_name", "left").select(
        "range_name",
        F.coalesce("n_tests", F.lit(0)).cast("bigint").alias("n_tests"),
        F.coalesce("n_fail", F.lit(0)).cast("bigint").alias("n_fail"),
    )


# --- calendars -----------------------------------------------------------------

TESTS_BY_WEEK_AND_WEEKDAY_SQL = """
SELECT CAST(isoyear(test_date) AS INTEGER) AS iso_year, CAST(week(test_date) AS INTEGER) AS iso_week,
       CAST(isodow(test_date) AS INTEGER) AS day_of_week,
       CAST(date_trunc('week', test_date) AS DATE) AS week_start, count(*) AS n_tests
FROM tests GROUP BY ALL
"""


def tests_by_week_and_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    d = F.col("test_date")
    return (
        _tests(spark, data_dir)
        .groupBy(
            dates.iso_year(d).alias("iso_year"),
            dates.iso_week(d).alias("iso_week"),
            dates.iso_day_of_week(d).alias("day_of_week"),
            dates.week_start(d).alias("week_start"),
        )
        .agg(F.count(F.lit(1)).alias("n_tests"))
    )


MOVING_DAILY_PASS_RATE_SQL = """
WITH daily AS (
  SELECT test_date, count(*) AS n_tests, count(*) FILTER (WHERE test_result = 'P') AS n_pass
  FROM tests GROUP BY test_date)
SELECT a.test_date, a.n_tests, a.n_pass, sum(b.n_tests) AS tests_7d, sum(b.n_pass) AS pass_7d,
       sum(b.n_pass)::DOUBLE / sum(b.n_tests) AS rate_7d
FROM daily a JOIN daily b ON b.test_date BETWEEN a.test_date - INTERVAL 6 DAY AND a.test_date
GROUP BY a.test_date, a.n_tests, a.n_pass
"""


def moving_daily_pass_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily counts, then a seven-calendar-day trailing frame over the days.

    The window runs over one row per date, so its single partition is bounded
    by the calendar, not by the number of tests.
    """
    daily = (
        _tests(spark, data_dir)
        .groupBy("test_date")
        .agg(F.count(F.lit(1)).alias("n_tests"), F.count_if(F.col("test_result") == "P").alias("n_pass"))
        .withColumn("_day", F.unix_date("test_date"))
    )
    w = Window.orderBy("_day").rangeBetween(-6, 0)
    return daily.select(
        "test_date", "n_tests", "n_pass",
        F.sum("n_tests").over(w).cast("bigint").alias("tests_7d"),
        F.sum("n_pass").over(w).cast("bigint").alias("pass_7d"),
    ).withColumn("rate_7d", F.col("pass_7d") / F.col("tests_7d"))


AREA_MONTHLY_REPORT_SQL = """
WITH t AS (SELECT DISTINCT * FROM tests),
g AS (
  SELECT strftime(test_date, '%Y-%m') AS month,
         CASE WHEN trim(postcode_area) = '' OR postcode_area IS NULL THEN 'UNKNOWN'
              ELSE upper(trim(postcode_area)) END AS area,
         count(*) AS n_tests, count(*) FILTER (WHERE test_result IN ('P', 'PRS')) AS n_pass
  FROM t GROUP BY 1, 2)
SELECT month, area, n_tests, n_pass, n_pass::DOUBLE / n_tests AS pass_rate,
       n_tests::DOUBLE / sum(n_tests) OVER (PARTITION BY month) AS share,
       CAST(rank() OVER (PARTITION BY month ORDER BY n_tests DESC) AS INTEGER) AS rank
FROM g
"""


def area_monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and area; the month windows run over the aggregated rows only."""
    g = (
        _distinct_tests(spark, data_dir)
        .groupBy(
            dates.month_label(F.col("test_date")).alias("month"),
            area_key(F.col("postcode_area")).alias("area"),
        )
        .agg(
            F.count(F.lit(1)).alias("n_tests"),
            F.count_if(F.col("test_result").isin("P", "PRS")).alias("n_pass"),
        )
    )
    by_month = Window.partitionBy("month")
    return g.select(
        "month", "area", "n_tests", "n_pass",
        (F.col("n_pass") / F.col("n_tests")).alias("pass_rate"),
        (F.col("n_tests") / F.sum("n_tests").over(by_month)).alias("share"),
        F.rank().over(by_month.orderBy(F.col("n_tests").desc())).cast("int").alias("rank"),
    )


# --- rankings and pages -----------------------------------------------------

MOST_TESTED_VEHICLES_SQL = """
WITH t AS (SELECT DISTINCT * FROM tests),
c AS (SELECT vehicle_id, count(*) AS n_tests FROM t GROUP BY vehicle_id)
SELECT CAST(row_number() OVER (ORDER BY n_tests DESC, vehicle_id) AS INTEGER) AS position,
       vehicle_id, n_tests, n_tests::DOUBLE / (SELECT count(*) FROM t) AS share
FROM c ORDER BY n_tests DESC, vehicle_id LIMIT 20
"""


def most_tested_vehicles(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """Top vehicles by test count; the ranking window sees only the top rows."""
    t = _distinct_tests(spark, data_dir)
    total = t.agg(F.count(F.lit(1))).scalar()
    order = [F.col("n_tests").desc(), F.col("vehicle_id").asc()]
    best = t.groupBy("vehicle_id").agg(F.count(F.lit(1)).alias("n_tests")).orderBy(*order).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        "vehicle_id", "n_tests",
        (F.col("n_tests") / total).alias("share"),
    )


TESTS_PAGE_SQL = """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY test_mileage DESC NULLS LAST, test_id) AS position,
         test_id, vehicle_id, test_mileage
  FROM tests)
WHERE position BETWEEN 101 AND 150
"""


def page(df: DataFrame, order: list, offset: int, size: int, position: str = "position") -> DataFrame:
    """Rows ``offset + 1`` to ``offset + size`` of ``df`` in ``order``, numbered.

    Each task keeps only its best ``offset + size`` rows (a top-k), so the
    numbering window sees at most that many rows.
    """
    top = df.orderBy(*order).limit(offset + size)
    numbered = top.withColumn(position, F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    return numbered.filter(F.col(position) > offset)


def tests_page(spark: SparkSession, data_dir: str, offset: int = 100, size: int = 50) -> DataFrame:
    order = [F.col("test_mileage").desc_nulls_last(), F.col("test_id").asc()]
    rows = page(_tests(spark, data_dir), order, offset, size)
    return rows.select("position", "test_id", "vehicle_id", "test_mileage")


TOP_MILEAGE_PER_AREA_SQL = """
WITH t AS (SELECT DISTINCT * FROM tests WHERE test_mileage IS NOT NULL)
SELECT * FROM (
  SELECT postcode_area, test_id, test_mileage,
         CAST(rank() OVER (PARTITION BY postcode_area ORDER BY test_mileage DESC) AS INTEGER) AS rank
  FROM t)
WHERE rank <= 3
"""


def top_mileage_per_area(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """Tests ranked by mileage within their area, ranks up to ``top`` kept.

    rank = 1 + tests with strictly greater mileage. Tests are first counted per
    (area, reading); the ranking window runs over those counts, whose number per
    area is bounded by the distinct readings. The few qualifying (area, reading)
    pairs are then joined back to the tests; adaptive execution broadcasts
    them when their measured size is small.
    """
    t = distinct_rows(_tests(spark, data_dir).filter(F.col("test_mileage").isNotNull()), "test_id")
    per_value = t.groupBy("postcode_area", "test_mileage").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("postcode_area").orderBy(F.col("test_mileage").desc())
    ranked = per_value.withColumn("rank", F.sum("n").over(w) - F.col("n") + 1).filter(F.col("rank") <= top)
    keep = ranked.select(
        F.col("postcode_area").alias("_a"), F.col("test_mileage").alias("_m"), F.col("rank").cast("int").alias("rank")
    )
    joined = t.join(keep, t["postcode_area"].eqNullSafe(keep["_a"]) & (t["test_mileage"] == keep["_m"]), "inner")
    return joined.select("postcode_area", "test_id", "test_mileage", "rank")


# --- lists of areas -----------------------------------------------------------

TESTS_IN_AREAS_SQL = """
SELECT postcode_area, count(*) AS n_tests, count(DISTINCT vehicle_id) AS n_vehicles
FROM tests WHERE postcode_area IN ('PD', 'RC', 'HS', 'ZZ') GROUP BY postcode_area
"""

AREAS_OF_INTEREST = ["PD", "RC", "HS", "ZZ"]


def tests_in_areas_of(tests: DataFrame, areas: list[str]) -> DataFrame:
    return (
        tests.filter(F.col("postcode_area").isin(*areas))
        .groupBy("postcode_area")
        .agg(F.count(F.lit(1)).alias("n_tests"), F.count_distinct("vehicle_id").alias("n_vehicles"))
    )


def tests_in_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return tests_in_areas_of(_tests(spark, data_dir), AREAS_OF_INTEREST)


AREA_RESULT_MAP_SQL = """
SELECT postcode_area, map_from_entries(list((test_result, n) ORDER BY test_result)) AS result_counts,
       sum(n) AS n_tests
FROM (SELECT postcode_area, test_result, count(*) AS n FROM tests GROUP BY ALL)
GROUP BY postcode_area
"""


def area_result_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area, a map from result code to tests; built from per-(area, code) counts."""
    per_code = _tests(spark, data_dir).groupBy("postcode_area", "test_result").agg(F.count(F.lit(1)).alias("n"))
    return per_code.groupBy("postcode_area").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("test_result", "n")))).alias("result_counts"),
        F.sum("n").cast("bigint").alias("n_tests"),
    )


# --- sampling -------------------------------------------------------------------

# Sampling fraction per result code; other codes are never sampled.
SAMPLE_FRACTIONS = {"P": 0.01, "F": 0.05, "PRS": 0.10, "ABA": 0.50}


def sample_by_key(df: DataFrame, key: str, fractions: dict[str, float], id_col: str, seed: int) -> DataFrame:
    """Keep each row independently with its key's fraction.

    The draw is a hash of the row's id and the seed, so the same seed gives the
    same sample however the input is partitioned or recomputed.
    """
    frac = F.lit(0.0)
    for k, f in fractions.items():
        frac = F.when(F.col(key) == k, F.lit(f)).otherwise(frac)
    draw = (F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30)))
    return df.filter(draw < frac)


def stratified_test_sample(spark: SparkSession, data_dir: str, seed: int = 2023) -> DataFrame:
    return sample_by_key(_distinct_tests(spark, data_dir), "test_result", SAMPLE_FRACTIONS, "test_id", seed)


DEDUPE_TESTS_SQL = "SELECT DISTINCT * FROM tests"


def dedupe_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    return _distinct_tests(spark, data_dir)


FIRST_ROWS_PREVIEW_SQL = """
SELECT test_id AS "TEST_ID", vehicle_id AS "VEHICLE_ID", test_date AS "TEST_DATE", test_class AS "TEST_CLASS",
       test_type AS "TEST_TYPE", test_result AS "TEST_RESULT", test_mileage AS "TEST_MILEAGE",
       postcode_area AS "POSTCODE_AREA"
FROM tests ORDER BY test_id LIMIT 10
"""


def pick(df: DataFrame, ordinals: list[int], names: list[str]) -> DataFrame:
    """Columns by 0-based position, renamed, as a saved plan's projection names them."""
    cols = [df.columns[i] for i in ordinals]
    return df.select(*[F.col(f"`{c}`").alias(n) for c, n in zip(cols, names)])


def first_rows_preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    t = _tests(spark, data_dir)
    first = t.orderBy("test_id").limit(n)
    return pick(first, list(range(len(t.columns))), [c.upper() for c in t.columns])
