"""Rules for raw delivered test lines: split, validate, type, or reject with a reason.

A delivered file is CSV text. Its first line is the header. Fields are
separated by commas; double quotes enclose a field that may hold commas. All
rules are column expressions, so parsing runs inside Spark's generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.operators.distribute import spread

# Column names of a delivered test file, as its header line lists them.
FEED_COLUMNS = (
    "test_id", "vehicle_id", "test_date", "test_class",
    "test_type", "test_result", "test_mileage", "postcode_area",
)

# One field after its comma: plain characters and quoted parts, which may hold commas; a
# quote that nothing closes reaches to the line's end. Each character is read once.
FIELD = r'(?s),((?:[^",]++|"[^"]*+(?:"|$))*+)'

TEST_TYPES = ("NT", "RT")
TEST_RESULTS = ("P", "F", "PRS", "ABA")

# Rejection reasons, in the order they are checked.
REASONS = ("field_count", "bad_id", "bad_date", "bad_value")

INTEGER = r"^[0-9]+$"
SIGNED_INTEGER = r"^-?[0-9]+$"
MILEAGE = r"^([0-9]+|[0-9]{1,3}(,[0-9]{3})+)$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def strip_carriage_return(line: Column) -> Column:
    return F.regexp_replace(line, "\r$", "")


def _field(fields: Column, i: int) -> Column:
    """Field ``i``: spaces trimmed, enclosing quotes removed, doubled quotes undone."""
    raw = F.trim(F.try_element_at(fields, F.lit(i + 1)))
    quoted = raw.rlike('^".*"$') & (F.length(raw) >= 2)
    inner = F.regexp_replace(F.substring(raw, 2, 2**31 - 1), '"$', "")
    return F.trim(F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(raw))


def parse(lines: DataFrame, text: str = "text") -> DataFrame:
    """Add the typed fields, ``valid`` and ``reason`` of each data line in column ``text``.

    Parsing is staged: split once, clean each field once, then type and check.
    Each stage is its own projection, so the regular-expression split is not
    repeated inside every conditional that reads a field.
    """
    base = list(lines.columns)
    split = lines.select("*", F.regexp_extract_all(F.concat(F.lit(","), F.col(text)), F.lit(FIELD)).alias("_fields"))
    cleaned = split.select(
        *base,
        F.size("_fields").alias("_n"),
        *[_field(F.col("_fields"), i).alias(f"_f_{name}") for i, name in enumerate(FEED_COLUMNS)],
    )
    f = {name: F.col(f"_f_{name}") for name in FEED_COLUMNS}
    mileage_text = f["test_mileage"]
    typed = {
        "test_id": F.when(f["test_id"].rlike(INTEGER), f["test_id"].try_cast("bigint")),
        "vehicle_id": F.when(f["vehicle_id"].rlike(INTEGER), f["vehicle_id"].try_cast("bigint")),
        "test_date": F.when(f["test_date"].rlike(ISO_DATE), F.try_to_date(f["test_date"], "yyyy-MM-dd")),
        "test_class": F.when(f["test_class"].rlike(SIGNED_INTEGER), f["test_class"].try_cast("int")),
        "test_type": F.when(f["test_type"].isin(*TEST_TYPES), f["test_type"]),
        "test_result": F.when(F.upper(f["test_result"]).isin(*TEST_RESULTS), F.upper(f["test_result"])),
        "test_mileage": F.when(
            mileage_text.rlike(MILEAGE), F.regexp_replace(mileage_text, ",", "").try_cast("int")
        ),
        "postcode_area": F.when(f["postcode_area"] != "", f["postcode_area"]),
    }
    converted = cleaned.select(
        *base, "_n", (mileage_text == "").alias("_no_mileage"), *[v.alias(k) for k, v in typed.items()]
    )
    c = {k: F.col(k) for k in typed}
    reason = (
        F.when(F.col("_n") != len(FEED_COLUMNS), F.lit("field_count"))
        .when(c["test_id"].isNull() | c["vehicle_id"].isNull(), F.lit("bad_id"))
        .when(c["test_date"].isNull(), F.lit("bad_date"))
        .when(
            c["test_class"].isNull() | c["test_type"].isNull() | c["test_result"].isNull()
            | (c["test_mileage"].isNull() & ~F.col("_no_mileage")),
            F.lit("bad_value"),
        )
    )
    # Filters on what a generator returns stay above it, so no filter repeats the parsing.
    found = F.struct(*typed, reason.alias("reason"), reason.isNull().alias("valid"))
    return converted.select(*base, F.inline(F.array(found)))


def classify(feed: DataFrame) -> DataFrame:
    """Sort every delivered line into 'skip', 'valid' or 'invalid'.

    Skipped: line 1 of its file, a repeated header, an empty line (all after
    removing one trailing carriage return).
    """
    with_text = spread(feed).withColumn("text", strip_carriage_return(F.col("line")))
    skip = (F.col("line_no") == 1) | (F.col("text") == "") | (F.col("text") == ",".join(FEED_COLUMNS))
    parsed = parse(with_text.withColumn("_skip", skip))
    kind = F.when(F.col("_skip"), F.lit("skip")).when(F.col("valid"), F.lit("valid")).otherwise(F.lit("invalid"))
    return parsed.withColumn("kind", kind).drop("_skip")


VALID_COLUMNS = list(FEED_COLUMNS) + ["file_name", "line_no"]


def valid_rows(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("kind") == "valid").select(*VALID_COLUMNS)


def rejected_rows(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("kind") == "invalid").select("file_name", "line_no", "line", "reason")


# The same rules in DuckDB SQL: CTEs ``data`` (every line, with ``skipped``)
# and ``judged`` (data lines, typed, with ``reason`` null when valid). Fields
# are extracted with a comma put before the line, so every field is a match
# that starts with its separator.
FEED_RULES_SQL = r"""
WITH raw AS (
  SELECT file_name, line_no, line, regexp_replace(line, '\r$', '') AS text FROM test_feed),
hdr AS (SELECT file_name AS hf, text AS header FROM raw WHERE line_no = 1),
data AS (
  SELECT r.*, (r.line_no = 1 OR r.text = '' OR r.text = h.header) AS skipped
  FROM raw r LEFT JOIN hdr h ON r.file_name = h.hf),
split AS (
  SELECT *, regexp_extract_all(',' || text, ',("(?:[^"]|"")*"|[^,]*)', 1) AS raw_fields FROM data WHERE NOT skipped),
clean AS (
  SELECT *, len(raw_fields) AS n,
         list_transform(raw_fields, lambda f: trim(CASE WHEN length(trim(f)) >= 2 AND starts_with(trim(f), '"') AND ends_with(trim(f), '"')
                                             THEN replace(trim(f)[2:-2], '""', '"') ELSE trim(f) END)) AS f
  FROM split),
typed AS (
  SELECT file_name, line_no, line, n,
    CASE WHEN regexp_full_match(f[1], '[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS test_id,
    CASE WHEN regexp_full_match(f[2], '[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS vehicle_id,
    CASE WHEN regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(try_strptime(f[3], '%Y-%m-%d') AS DATE) END AS test_date,
    CASE WHEN regexp_full_match(f[4], '-?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END AS test_class,
    CASE WHEN f[5] IN ('NT', 'RT') THEN f[5] END AS test_type,
    CASE WHEN upper(f[6]) IN ('P', 'F', 'PRS', 'ABA') THEN upper(f[6]) END AS test_result,
    f[7] = '' AS no_mileage,
    CASE WHEN regexp_full_match(f[7], '[0-9]+|[0-9]{1,3}(,[0-9]{3})+') THEN TRY_CAST(replace(f[7], ',', '') AS INTEGER) END AS test_mileage,
    CASE WHEN f[8] <> '' THEN f[8] END AS postcode_area
  FROM clean),
judged AS (
  SELECT *, CASE WHEN n <> 8 THEN 'field_count'
                 WHEN test_id IS NULL OR vehicle_id IS NULL THEN 'bad_id'
                 WHEN test_date IS NULL THEN 'bad_date'
                 WHEN test_class IS NULL OR test_type IS NULL OR test_result IS NULL
                      OR (test_mileage IS NULL AND NOT no_mileage) THEN 'bad_value' END AS reason
  FROM typed)
"""
