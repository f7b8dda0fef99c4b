"""A user-defined Spark data sink that commits all of a write or none of it.

Each write task streams its Arrow batches into one Parquet piece of its own. When every
task has succeeded, Spark calls ``commit`` on the driver with the tasks' messages, and
one small file, the write's list of pieces, publishes them all. No piece is ever moved,
which object stores do slowly and in many steps. Readers take only listed pieces, so
those of failed, repeated or still running attempts are never seen, and a rerun
writes every row exactly once. A list ends with the number of its pieces; one that was
cut off while being written counts as absent.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceWriter, WriterCommitMessage

from kerbside.sources.shared_files import open_path, qualified

LISTS, PIECES = "lists", "pieces"


@dataclass
class PieceWritten(WriterCommitMessage):
    piece: str  # path below the target, empty if the task had no rows
    rows: int


class ListedWriter(DataSourceArrowWriter):
    def __init__(self, options: dict, overwrite: bool):
        self.target = options["path"].rstrip("/")
        self.job = options.get("job_id") or uuid.uuid4().hex
        self.fail_task = int(options.get("fail_task", "-1"))

    def write(self, iterator):
        import pyarrow.parquet as pq
        from pyspark import TaskContext

        ctx = TaskContext.get()
        part = ctx.partitionId() if ctx else 0
        if part == self.fail_task:
            raise RuntimeError(f"task {part} stopped on request")
        filesystem, base = open_path(self.target)
        # Attempts of one task may run at the same time, each into its own piece.
        piece = f"{PIECES}/{self.job}/part-{part:05d}-{uuid.uuid4().hex[:12]}.parquet"
        writer, rows = None, 0
        for batch in iterator:
            if writer is None:
                filesystem.create_dir(f"{base}/{PIECES}/{self.job}", recursive=True)
                writer = pq.ParquetWriter(f"{base}/{piece}", batch.schema, filesystem=filesystem)
            writer.write_batch(batch)
            rows += batch.num_rows
        if writer is None:
            return PieceWritten("", 0)
        writer.close()
        return PieceWritten(piece, rows)

    def commit(self, messages):
        filesystem, base = open_path(self.target)
        pieces = [m.piece for m in messages if m is not None and m.piece]
        filesystem.create_dir(f"{base}/{LISTS}", recursive=True)
        with filesystem.open_output_stream(f"{base}/{LISTS}/{self.job}.txt") as out:
            out.write("\n".join([*pieces, str(len(pieces))]).encode())

    def abort(self, messages):
        """Remove the pieces of tasks that had succeeded; others are never listed."""
        filesystem, base = open_path(self.target)
        for message in messages:
            if message is not None and message.piece:
                filesystem.delete_file(f"{base}/{message.piece}")


class ListedParquetSink(DataSource):
    """``df.write.format("kerbside_atomic").mode("append").save(path)``."""

    @classmethod
    def name(cls) -> str:
        return "kerbside_atomic"

    def writer(self, schema, overwrite: bool) -> DataSourceWriter:
        return ListedWriter(self.options, overwrite)


def write_atomic(df: DataFrame, path: str, **options) -> None:
    """Write ``df`` through the all-or-nothing sink into ``path``."""
    spark = df.sparkSession
    spark.dataSource.register(ListedParquetSink)
    df.write.format(ListedParquetSink.name()).mode("append").options(**options).save(qualified(spark, path))


def read_committed(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows of every committed write under ``path``, as it stands now."""
    target = qualified(spark, path).rstrip("/")
    reader = spark.read.schema(schema)
    filesystem, base = open_path(target)
    if filesystem.get_file_info(f"{base}/{LISTS}").type.name == "NotFound":
        return spark.createDataFrame([], schema)
    lines = F.split("value", "\n")
    lists = spark.read.text(f"{target}/{LISTS}", wholetext=True).select(lines.alias("lines"))
    whole = lists.filter(F.element_at("lines", -1) == (F.size("lines") - 1).cast("string"))
    pieces = whole.select(F.explode(F.slice("lines", 1, F.size("lines") - 1)).alias("piece")).collect()
    return reader.parquet(*(f"{target}/{p.piece}" for p in pieces)) if pieces else spark.createDataFrame([], schema)
