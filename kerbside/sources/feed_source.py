"""A user-defined Spark data source for delivered test files, one partition per file.

Delivered files are stored as one Parquet dataset of lines (file_name, line_no,
line). The reader plans one input partition per requested file. Each partition lists
the row groups whose statistics allow that file, so a task opens no others. A filter
on the file name reaches the planning, and files that it excludes get no partition.
"""

from __future__ import annotations

import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition

from kerbside.sources.shared_files import open_path, qualified

FEED_SCHEMA = "file_name string, line_no bigint, line string"


@dataclass
class FilePartition(InputPartition):
    file_name: str
    row_groups: dict[str, list[int]] = field(default_factory=dict)  # by Parquet file


class FeedReader(DataSourceReader):
    def __init__(self, options: dict):
        self.path = options["path"]
        self.files = json.loads(options.get("files", "[]"))

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for f in filters:
            if isinstance(f, (EqualTo, In)) and f.attribute == ("file_name",):
                wanted = set(f.value) if isinstance(f, In) else {f.value}
                self.files = [name for name in self.files if name in wanted]
            else:
                yield f

    def partitions(self) -> list[FilePartition]:
        import pyarrow.dataset as ds

        names = sorted(set(self.files))
        found = {name: FilePartition(name) for name in names}
        filesystem, base = open_path(self.path)
        for fragment in ds.dataset(base, filesystem=filesystem, format="parquet").get_fragments() if names else ():
            for group in fragment.row_groups:
                # A group without statistics may hold any file.
                known = (group.statistics or {}).get("file_name")
                first = bisect_left(names, known["min"]) if known else 0
                last = bisect_right(names, known["max"]) if known else len(names)
                for name in names[first:last]:
                    found[name].row_groups.setdefault(fragment.path, []).append(group.id)
        # Spark takes an empty list for one partition without a description.
        return list(found.values()) or [FilePartition("")]

    def read(self, partition: FilePartition) -> Iterator[pa.RecordBatch]:
        import pyarrow.compute as pc
        import pyarrow.parquet as pq

        filesystem, _ = open_path(self.path)
        for path, groups in partition.row_groups.items():
            with filesystem.open_input_file(path) as source:
                for batch in pq.ParquetFile(source).iter_batches(row_groups=groups, columns=["file_name", "line_no", "line"]):
                    rows = batch.filter(pc.equal(batch["file_name"], partition.file_name))
                    if rows.num_rows:
                        yield rows


class FeedFilesSource(DataSource):
    """``spark.read.format("kerbside_feed").option("path", p).option("files", json).load()``."""

    @classmethod
    def name(cls) -> str:
        return "kerbside_feed"

    def schema(self) -> str:
        return FEED_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return FeedReader(self.options)


def read_feed_files(spark: SparkSession, path: str, files: list[str] | None = None) -> DataFrame:
    """Lines of the requested feed files (default: every file in the dataset).

    The driver handles file names and row-group numbers only; the names are found
    by a distributed distinct when not given. Unknown names give no rows. The session
    is set to hand filters to Python sources.
    """
    if files is None:
        files = sorted(r[0] for r in spark.read.parquet(path).select("file_name").distinct().collect())
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(FeedFilesSource)
    return (
        spark.read.format(FeedFilesSource.name())
        .option("path", qualified(spark, path))
        .option("files", json.dumps(list(dict.fromkeys(files))))
        .load()
    )
