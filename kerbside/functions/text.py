"""Text normalisation for the register's dirty code and name columns.

Everything runs as built-in Spark expressions except accent folding: Spark has
no Unicode decomposition function, so that one step is an Arrow-batched pandas
UDF using the standard library's canonical decomposition.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


def squeeze_spaces(c: Column) -> Column:
    """Remove leading and trailing spaces and collapse inner runs of spaces to one."""
    return F.regexp_replace(F.trim(c), " {2,}", " ")


def _fold(value):
    if value is None:
        return None
    decomposed = unicodedata.normalize("NFD", value)
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch))


@pandas_udf(T.StringType())
def fold_accents(values: pd.Series) -> pd.Series:
    """Drop accents: canonical decomposition, then combining marks removed."""
    return values.map(_fold, na_action="ignore")


def make_key(make: Column) -> Column:
    """Normalised maker: spaces squeezed, upper case, accents removed; null stays null."""
    return fold_accents(F.upper(squeeze_spaces(make)))


def make_key_or_unknown(make: Column) -> Column:
    return F.coalesce(make_key(make), F.lit("UNKNOWN"))


def with_make_key(df: DataFrame, unknown: str | None = None, make: str = "make", out: str = "make_key") -> DataFrame:
    """Add the normalised maker ``out`` to ``df``.

    The Python accent folding runs once per distinct spelling, not once per
    row: spellings are few, so their keys are computed on the distinct values
    and joined back (broadcast when the checked count is small).
    """
    from kerbside.operators.joins import checked_broadcast

    spellings = df.select(F.col(make).alias("_spelling")).distinct().filter(F.col("_spelling").isNotNull())
    keys = spellings.select("_spelling", make_key(F.col("_spelling")).alias(out))
    joined = df.join(checked_broadcast(keys), df[make] == keys["_spelling"], "left").drop("_spelling")
    if unknown is not None:
        joined = joined.withColumn(out, F.coalesce(F.col(out), F.lit(unknown)))
    return joined


def clean_code(c: Column) -> Column:
    """A code value with outer spaces removed and upper-cased (colour, area)."""
    return F.upper(F.trim(c))


def department_key(department: Column) -> Column:
    """Department with spaces squeezed and lower-cased; 'unknown' when null or empty."""
    key = F.lower(squeeze_spaces(department))
    return F.when(key.isNull() | (key == ""), F.lit("unknown")).otherwise(key)


def area_key(area: Column) -> Column:
    """Postcode area trimmed and upper-cased; 'UNKNOWN' when null or empty."""
    key = clean_code(area)
    return F.when(key.isNull() | (key == ""), F.lit("UNKNOWN")).otherwise(key)
