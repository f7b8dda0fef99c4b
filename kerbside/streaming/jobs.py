"""Streaming jobs over arriving files, restartable from their checkpoints.

Every job reads a folder of arriving Parquet files with Structured Streaming
and writes through ``foreachBatch``. Each micro-batch writes only its own
output folder ``batch_id=N``, replacing it if the batch runs again, so a
restart that repeats the last batch leaves the same result: the checkpoint
records which batches are done, and repeating one is harmless.

Jobs that keep a state store it as versions: batch N makes version N from version
N - 1. Versions that the same run wrote and no longer needs are removed.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kerbside.functions import feed as rules
from kerbside.operators.aggregates import count_by_outcome
from kerbside.plans.register import ATTRIBUTES, CHANGE_PRIORITY, event_struct
from kerbside.warehouse import tables

FEED_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)


def _stream(spark: SparkSession, folder: str, schema, files_per_batch: int) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def _run(query_writer, checkpoint: str) -> None:
    """Process all input available now, then stop; a later call resumes from the checkpoint."""
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def _write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")


# The newest versions of a state that stay: the last batch's input and output, and one for readers.
KEPT_VERSIONS = 3


def _versions(folder: str) -> Callable[[DataFrame, int], DataFrame]:
    """A function that stores a state as version N below ``folder`` and reads it back.

    It removes the versions it wrote itself that are older than the newest ``KEPT_VERSIONS``.
    """
    written: list[str] = []

    def store(state: DataFrame, version: int) -> DataFrame:
        spark, path = state.sparkSession, f"{folder}/v={version}"
        state.write.mode("overwrite").parquet(path)
        written.append(path)
        while len(written) > KEPT_VERSIONS:
            old = spark._jvm.org.apache.hadoop.fs.Path(written.pop(0))
            old.getFileSystem(spark._jsc.hadoopConfiguration()).delete(old, True)
        return spark.read.parquet(path)

    return store


def _with_previous(counts: DataFrame, folder: str, batch_id: int) -> DataFrame:
    """The batch's counts and those of the version before it; ``n_new`` is null for the latter."""
    if batch_id == 0:
        return counts
    previous = counts.sparkSession.read.parquet(f"{folder}/v={batch_id - 1}").drop("n_new")
    return counts.unionByName(previous, allowMissingColumns=True)


def _newest(versions: DataFrame) -> DataFrame:
    return versions.filter(F.col("v") == versions.agg(F.max("v")).scalar())


# --- passes per colour ----------------------------------------------------------

def stream_passes_by_colour(
    spark: SparkSession, source: str, vehicles: DataFrame, work: str, result_table: str, files_per_batch: int = 1
) -> DataFrame:
    """Keep passes per colour in ``result_table`` (database.table) as test files arrive in ``source``.

    Each batch counts its passes per colour (tests pre-counted per vehicle before
    meeting the register), adds them to the totals and publishes these as the table.
    """
    tests_schema = spark.read.parquet(source).schema
    register = vehicles.select("vehicle_id", "colour")
    store = _versions(f"{work}/totals")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        counts = count_by_outcome(register, batch, "vehicle_id", F.col("test_result") == "P", "colour")
        both = _with_previous(counts, f"{work}/totals", batch_id)
        totals = store(both.groupBy("colour").agg(F.sum("count").alias("count")), batch_id)
        tables.replace_table(totals.sparkSession, totals, result_table)

    writer = _stream(spark, source, tests_schema, files_per_batch).writeStream.foreachBatch(per_batch)
    _run(writer, f"{work}/checkpoint")
    spark.catalog.refreshTable(result_table)
    return spark.table(result_table).orderBy(F.col("count").asc(), F.col("colour").asc_nulls_first())


# --- feed ingestion -----------------------------------------------------------

# Delivered feed files are small and many, so a batch takes all that wait, up to this number.
FEED_FILES_PER_BATCH = 2_000


def stream_ingest_feed(
    spark: SparkSession, source: str, work: str, files_per_batch: int = FEED_FILES_PER_BATCH
) -> DataFrame:
    """Validate arriving feed lines; valid rows and quarantined lines go to their own tables."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        classified = rules.classify(batch).persist()
        try:
            _write_batch(rules.valid_rows(classified), f"{work}/valid", batch_id)
            _write_batch(rules.rejected_rows(classified), f"{work}/quarantine", batch_id)
        finally:
            classified.unpersist()

    writer = _stream(spark, source, FEED_SCHEMA, files_per_batch).writeStream.foreachBatch(per_batch)
    _run(writer, f"{work}/checkpoint")
    return ingested_so_far(spark, work)


def ingested_so_far(spark: SparkSession, work: str) -> DataFrame:
    return spark.read.parquet(f"{work}/valid").select(*rules.VALID_COLUMNS)


def quarantined_so_far(spark: SparkSession, work: str) -> DataFrame:
    return spark.read.parquet(f"{work}/quarantine").select("file_name", "line_no", "line", "reason")


# --- daily counts by event date --------------------------------------------------

# Rows may arrive this many days after newer rows; a day's counts are final once
# the newest day seen is more than this far ahead of it.
LATENESS_DAYS = 60


def stream_daily_area_counts(spark: SparkSession, source: str, work: str, files_per_batch: int = 1) -> DataFrame:
    """Tests per day (event date) and area, as test files arrive.

    Each batch adds its counts to the totals, and nothing is dropped. It emits the counts of
    every day that became final with it, and corrected counts where it brought rows for days
    that were final before; ``emitted_daily_counts`` reads them. The answer holds all days,
    final or not.
    """
    tests_schema = spark.read.parquet(source).schema
    store = _versions(f"{work}/totals")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(F.col("test_date").alias("day"), "postcode_area").agg(
            F.count(F.lit(1)).alias("n_tests"), F.count(F.lit(1)).alias("n_new")
        )
        both = _with_previous(counts, f"{work}/totals", batch_id)
        totals = store(
            both.groupBy("day", "postcode_area").agg(F.sum("n_tests").alias("n_tests"), F.sum("n_new").alias("n_new")),
            batch_id,
        )
        _write_batch(_final_changes(totals), f"{work}/emitted", batch_id)

    writer = _stream(spark, source, tests_schema, files_per_batch).writeStream.foreachBatch(per_batch)
    _run(writer, f"{work}/checkpoint")
    return daily_counts_so_far(spark, work)


def _final_changes(totals: DataFrame) -> DataFrame:
    """Counts to emit after a batch: of days now final, those that were not, and those with new rows."""
    day, seen_before = F.col("day"), F.coalesce(F.col("n_tests") > F.col("n_new"), F.lit(True))
    newest, before = totals.agg(F.max(day), F.max(F.when(seen_before, day))).first()
    lateness = timedelta(days=LATENESS_DAYS)
    final = day < F.lit(newest - lateness) if newest else F.lit(False)
    was_final = day < F.lit(before - lateness) if before else F.lit(False)
    return totals.filter(final & (~was_final | F.col("n_new").isNotNull())).select(
        "day", "postcode_area", "n_tests", was_final.alias("is_correction")
    )


DAILY_AREA_COUNTS_SQL = "SELECT test_date AS day, postcode_area, count(*) AS n_tests FROM tests GROUP BY ALL"


def daily_counts_so_far(spark: SparkSession, work: str) -> DataFrame:
    return _newest(spark.read.parquet(f"{work}/totals")).select("day", "postcode_area", "n_tests")


def emitted_daily_counts(spark: SparkSession, work: str) -> DataFrame:
    """Every count emitted so far: batch_id, day, postcode_area, n_tests, is_correction."""
    return spark.read.parquet(f"{work}/emitted").select("batch_id", "day", "postcode_area", "n_tests", "is_correction")


def final_daily_counts(spark: SparkSession, work: str) -> DataFrame:
    """The final days' counts as last emitted: days over ``LATENESS_DAYS`` older than the newest day seen."""
    return emitted_daily_counts(spark, work).groupBy("day", "postcode_area").agg(
        F.max_by("n_tests", "batch_id").alias("n_tests")
    )


# --- register state from the change feed ---------------------------------------------

def initial_state(vehicles: DataFrame) -> DataFrame:
    """The register as state rows: each vehicle's row as an event with no instant."""
    reg = vehicles.dropDuplicates(["vehicle_id"])
    return reg.select(
        "vehicle_id",
        F.struct(
            F.lit(None).cast("timestamp_ntz").alias("changed_at"),
            F.lit(0).alias("prio"),
            *[F.col(c) for c in ATTRIBUTES],
        ).alias("w"),
    )


def stream_apply_vehicle_updates(
    spark: SparkSession, source: str, vehicles: DataFrame, work: str, files_per_batch: int = 1
) -> DataFrame:
    """Merge arriving change events into the stored register state.

    The state keeps, per vehicle, the winning event so far, deletes included,
    so an older event arriving late loses to it and cannot revive a deleted
    vehicle. Version -1 is the starting register; batch N writes version N
    from version N - 1 and its own events, so repeating a batch rewrites the
    same version, and the newest version is the register.
    """
    store = _versions(f"{work}/state")
    store(initial_state(vehicles), -1)
    updates_schema = spark.read.parquet(source).schema

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        prev = spark.read.parquet(f"{work}/state/v={batch_id - 1}")
        won = batch.groupBy("vehicle_id").agg(F.max(event_struct(batch)).alias("b"))
        merged = prev.join(won, "vehicle_id", "full").select(
            "vehicle_id", F.greatest(F.col("w"), F.col("b")).alias("w")
        )
        store(merged, batch_id)

    writer = _stream(spark, source, updates_schema, files_per_batch).writeStream.foreachBatch(per_batch)
    _run(writer, f"{work}/checkpoint")
    return register_now(spark, work)


def register_now(spark: SparkSession, work: str) -> DataFrame:
    state = _newest(spark.read.parquet(f"{work}/state"))
    return state.filter(F.col("w.prio") != CHANGE_PRIORITY["D"]).select(
        "vehicle_id", *[F.col(f"w.{c}").alias(c) for c in ATTRIBUTES]
    )
