"""One cleaned vehicle register for all other jobs, with a record of each repair."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.config import new_database, read_input
from kerbside.functions import dates
from kerbside.functions.text import squeeze_spaces, with_make_key
from kerbside.operators.joins import checked_broadcast
from kerbside.plans.vehicle_tests import FIRST_USE_SQL, register
from kerbside.warehouse import tables

TIDIED = ["model", "colour", "fuel_type"]


def _tidy_sql(name: str) -> str:
    return f"nullif(upper(regexp_replace(trim({name}), ' {{2,}}', ' ', 'g')), '')"


PUBLISH_CLEAN_REGISTER_SQL = f"""
WITH v AS (SELECT DISTINCT *, {_tidy_sql('make')} AS spelling, {FIRST_USE_SQL} AS first_use FROM vehicles),
n AS (SELECT spelling, strip_accents(spelling) AS make_key, count(*) AS n FROM v WHERE spelling IS NOT NULL GROUP BY 1),
c AS (SELECT spelling, first_value(spelling) OVER (PARTITION BY make_key ORDER BY n DESC, spelling) AS canonical FROM n),
p AS (SELECT v.*, canonical, {', '.join(f'{_tidy_sql(c)} AS new_{c}' for c in TIDIED)} FROM v LEFT JOIN c ON v.spelling = c.spelling)
SELECT vehicle_id, canonical AS make, new_model AS model, new_colour AS colour, new_fuel_type AS fuel_type, cylinder_capacity, first_use,
       list_filter([CASE WHEN make IS DISTINCT FROM canonical AND make IS NOT NULL THEN 'make' END,
         {', '.join(f"CASE WHEN {c} IS DISTINCT FROM new_{c} AND {c} IS NOT NULL THEN '{c}' END" for c in TIDIED)},
         CASE WHEN first_use_date IS DISTINCT FROM strftime(first_use, '%Y-%m-%d') AND first_use_date IS NOT NULL THEN 'first_use_date' END],
         lambda x: x IS NOT NULL) AS repairs
FROM p
"""


def tidy(text: Column) -> Column:
    """Upper case without needless spaces; null if nothing is left."""
    return F.nullif(F.upper(squeeze_spaces(text)), F.lit(""))


def canonical_makes(vehicles: DataFrame) -> DataFrame:
    """(stored, canonical) for every stored make: the tidied spelling that most vehicles of that maker have.

    Spellings with the same number of vehicles rank by code point.
    """
    stored = vehicles.groupBy(F.col("make").alias("stored")).agg(F.count("*").alias("n"))
    spelled = with_make_key(stored.withColumn("spelling", tidy(F.col("stored"))).filter("spelling IS NOT NULL"), make="spelling")
    counted = spelled.groupBy("make_key", "spelling").agg(F.sum("n").alias("n"))
    best = counted.groupBy("make_key").agg(F.min(F.struct(-F.col("n"), "spelling")).alias("best"))
    return spelled.join(best, "make_key").select("stored", F.col("best.spelling").alias("canonical"))


def clean(vehicles: DataFrame) -> DataFrame:
    """One row per vehicle with tidy values and the names of the columns that were repaired."""
    found = register(vehicles)
    makes = checked_broadcast(canonical_makes(found))
    published = {"make": F.col("canonical"), **{c: tidy(F.col(c)) for c in TIDIED}, "first_use_date": F.col("first_use").cast("string")}
    repairs = [F.when(F.col(c).isNotNull() & ~F.col(c).eqNullSafe(new), F.lit(c)) for c, new in published.items()]
    joined = found.join(makes, found["make"] == makes["stored"], "left")
    return joined.withColumn("first_use", dates.first_use(F.col("first_use_date"))).select(
        "vehicle_id", *(published[c].alias(c) for c in ["make", *TIDIED]), "cylinder_capacity", "first_use",
        F.array_compact(F.array(*repairs)).alias("repairs"),
    )


def publish_clean_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the cleaned register as a table and return it."""
    name = f"{new_database(spark, 'clean')}.vehicles"
    tables.save_table(clean(read_input(spark, data_dir, "vehicles")), name)
    return spark.table(name)
