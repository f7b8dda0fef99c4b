"""Reading a table under a declared schema.

Columns are matched to declared names case-insensitively and cast to the
declared types; undeclared columns are dropped and a declared column the table
lacks fails the read. A row that breaks a not-null declaration, or holds a
value that cannot be converted, goes to a quarantine instead of the output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared schema of the vehicle register.
VEHICLES_DECLARED = T.StructType(
    [
        T.StructField("vehicle_id", T.LongType(), False),
        T.StructField("make", T.StringType(), True),
        T.StructField("model", T.StringType(), True),
        T.StructField("colour", T.StringType(), True),
        T.StructField("fuel_type", T.StringType(), True),
        T.StructField("cylinder_capacity", T.IntegerType(), False),
        T.StructField("first_use_date", T.StringType(), True),
    ]
)


def conform(df: DataFrame, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """(conforming rows, quarantined rows) of ``df`` under ``schema``.

    Quarantined rows keep the declared columns as text, plus ``reason``.
    """
    by_lower = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in by_lower]
    if missing:
        raise ValueError(f"declared columns missing from the table: {missing}")
    source = {f.name: F.col(f"`{by_lower[f.name.lower()]}`") for f in schema.fields}
    cast = {f.name: source[f.name].try_cast(f.dataType) for f in schema.fields}
    problems = []
    for f in schema.fields:
        if not f.nullable:
            problems.append(F.when(source[f.name].isNull(), F.lit(f"null {f.name}")))
        problems.append(F.when(source[f.name].isNotNull() & cast[f.name].isNull(), F.lit(f"bad {f.name}")))
    reason = F.array_join(F.array_compact(F.array(*problems)), "; ")
    staged = df.select(
        *[cast[f.name].alias(f.name) for f in schema.fields],
        *[source[f.name].cast("string").alias(f"_raw_{f.name}") for f in schema.fields],
        reason.alias("_reason"),
    )
    good = staged.filter(F.col("_reason") == "").select(*[f.name for f in schema.fields])
    bad = staged.filter(F.col("_reason") != "").select(
        *[F.col(f"_raw_{f.name}").alias(f.name) for f in schema.fields], F.col("_reason").alias("reason")
    )
    return good, bad
