"""The headline question: how many tests passed, per vehicle colour.

Vehicles are joined to their tests on ``vehicle_id``; only results exactly 'P'
count (a 'PRS' or ' p' is not a pass); joined rows are counted per colour as
stored, so repeated rows count each time and a null colour is one group.
The answer is sorted by count ascending, ties by colour with nulls first.

The same question is offered as a DataFrame plan, as SQL text over tables named
``vehicles`` and ``tests``, with a user-chosen join strategy, as a query saved in
the catalog and run later, and with table names bound at run time.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.config import new_database, read_input
from kerbside.operators.aggregates import count_by_outcome
from kerbside.operators.joins import join
from kerbside.warehouse import tables

# Flagship SQL. Passes are counted per vehicle before the join, so a vehicle
# holding a large share of the tests reaches the join as a single row.
PASSES_BY_COLOUR_SQL = """
WITH passes AS (
  SELECT vehicle_id, count(*) AS n
  FROM tests
  WHERE test_result = 'P'
  GROUP BY vehicle_id
)
SELECT v.colour, CAST(sum(p.n) AS BIGINT) AS colourcount
FROM vehicles v
JOIN passes p ON v.vehicle_id = p.vehicle_id
GROUP BY v.colour
ORDER BY colourcount ASC, v.colour ASC NULLS FIRST
"""

# The flagship as plainly written, without the per-vehicle pre-count.
PASSES_BY_COLOUR_PLAIN_SQL = """
SELECT v.colour, count(*) AS count
FROM vehicles v JOIN tests t ON v.vehicle_id = t.vehicle_id
WHERE t.test_result = 'P'
GROUP BY v.colour
ORDER BY count ASC, v.colour ASC NULLS FIRST
"""

JOIN_STRATEGIES = ("broadcast", "shuffle_hash", "sort_merge")

# Every strategy gives the flagship rows.
JOIN_STRATEGY_PASSES_BY_COLOUR_SQL = " UNION ALL ".join(
    f"SELECT '{s}' AS strategy, * FROM ({PASSES_BY_COLOUR_PLAIN_SQL})" for s in JOIN_STRATEGIES
)


def passes_by_colour_of(vehicles: DataFrame, tests: DataFrame, count_name: str = "count") -> DataFrame:
    """Passed tests per colour for any register and tests frames."""
    return count_by_outcome(
        vehicles, tests, on="vehicle_id", where=F.col("test_result") == "P", by="colour",
        count_name=count_name,
    )


def passes_by_colour(spark: SparkSession, data_dir: str) -> DataFrame:
    return passes_by_colour_of(read_input(spark, data_dir, "vehicles"), read_input(spark, data_dir, "tests"))


def passes_by_colour_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship as SQL text; the inputs are registered as ``vehicles`` and ``tests``."""
    inputs = {"vehicles": read_input(spark, data_dir, "vehicles"), "tests": read_input(spark, data_dir, "tests")}
    with tables.temp_views(spark, inputs):
        return spark.sql(PASSES_BY_COLOUR_SQL)


def passes_by_colour_with_strategy(vehicles: DataFrame, tests: DataFrame, strategy: str) -> DataFrame:
    """The flagship with the register joined by the named strategy."""
    passes = (
        tests.filter(F.col("test_result") == "P")
        .groupBy("vehicle_id")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    joined = join(vehicles.select("vehicle_id", "colour"), passes, "vehicle_id", "inner", strategy)
    return joined.groupBy("colour").agg(F.sum("_n").cast("bigint").alias("count"))


def join_strategy_passes_by_colour(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship once per join strategy, tagged with the strategy's name."""
    vehicles = read_input(spark, data_dir, "vehicles")
    tests = read_input(spark, data_dir, "tests")
    parts = [
        passes_by_colour_with_strategy(vehicles, tests, s).select(
            F.lit(s).alias("strategy"), "colour", "count"
        )
        for s in JOIN_STRATEGIES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def bind_tables(spark: SparkSession, sql_text: str, tables_by_alias: dict[str, str]) -> DataFrame:
    """Run ``sql_text`` with each alias bound to a physical table.

    The bindings are common table expressions, which the analyzer matches
    case-insensitively and only as whole table identifiers. Analysis runs with
    an empty database current, so an alias missing from the map fails instead
    of reaching a stored table of that name. The current database is restored.
    """
    ctes = ", ".join(
        f"`{alias}` AS (SELECT * FROM {tables.quote_name(physical)})"
        for alias, physical in tables_by_alias.items()
    )
    own = re.match(r"(?i)\s*WITH\s+", sql_text)
    bound = f"WITH {ctes}, {sql_text[own.end():]}" if own else f"WITH {ctes} {sql_text}"
    apart = spark.newSession()  # it has none of the caller's temporary views
    with tables.empty_current_database(apart):
        return apart.sql(bound)


def query_with_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship SQL run over stored copies of the inputs kept under other names."""
    db = new_database(spark, "aliases")
    tables.save_table(read_input(spark, data_dir, "vehicles"), f"{db}.register_copy")
    tables.save_table(read_input(spark, data_dir, "tests"), f"{db}.tests_copy")
    return bind_tables(
        spark, PASSES_BY_COLOUR_SQL,
        {"vehicles": f"{db}.register_copy", "tests": f"{db}.tests_copy"},
    )


def saved_query_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the flagship SQL in the catalog under a name, then run it by name."""
    db = new_database(spark, "saved")
    tables.save_table(read_input(spark, data_dir, "vehicles"), f"{db}.vehicles")
    tables.save_table(read_input(spark, data_dir, "tests"), f"{db}.tests")
    tables.save_query(spark, "passes_by_colour", PASSES_BY_COLOUR_SQL, database=db)
    return tables.run_query(spark, "passes_by_colour", database=db)
