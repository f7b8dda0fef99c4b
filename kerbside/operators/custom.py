"""User-defined operators over one table or two grouped tables.

Both run Python on executors over Arrow batches; use them only where built-in
expressions cannot say what is needed. ``map_table`` sees each task's batches
in turn and must not hold a whole partition. ``map_cogroups`` hands one key's
rows from both inputs to the function together, so a key's rows must be few. Each
call costs time: let very small groups share a key (see ``plans.register.merged_register``).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def map_table(
    df: DataFrame, fn: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Apply ``fn`` to the Arrow batches of every partition of ``df``."""
    return df.mapInArrow(fn, schema)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``fn(left_rows, right_rows)`` to the rows of each key from both inputs."""
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(fn, schema)
