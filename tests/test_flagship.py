"""The passes-per-colour question through every route gives the same rows."""

from __future__ import annotations

from helpers import duck_for
from helpers import assert_same_rows, plan_text, rows_of_spark

from kerbside.plans import flagship


def test_passes_by_colour_matches_plain_sql(spark, mid_dir):
    con = duck_for(mid_dir)
    got = flagship.passes_by_colour(spark, mid_dir)
    assert got.columns == ["colour", "count"]
    assert_same_rows(got, con, flagship.PASSES_BY_COLOUR_PLAIN_SQL)


def test_sorted_by_count_then_colour_nulls_first(spark):
    vehicles = spark.createDataFrame(
        [(1, "RED"), (2, None), (3, "BLUE"), (3, "BLUE"), (4, "red ")], "vehicle_id bigint, colour string"
    )
    tests = spark.createDataFrame(
        [(1, "P"), (2, "P"), (3, "P"), (4, "PRS"), (4, " P"), (9, "P"), (1, "F")],
        "vehicle_id bigint, test_result string",
    )
    rows = [tuple(r) for r in flagship.passes_by_colour_of(vehicles, tests).collect()]
    # vehicle 3 is listed twice in the register, so its one pass counts twice
    assert rows == [(None, 1), ("RED", 1), ("BLUE", 2)]


def test_sql_text_equals_dataframe(spark, mid_dir):
    a = rows_of_spark(flagship.passes_by_colour_sql(spark, mid_dir))
    b = rows_of_spark(flagship.passes_by_colour(spark, mid_dir))
    assert a == b


def test_every_strategy_gives_the_same_rows_and_plan(spark, small_dir):
    from kerbside.config import read_input

    v = read_input(spark, small_dir, "vehicles")
    t = read_input(spark, small_dir, "tests")
    expected = rows_of_spark(flagship.passes_by_colour(spark, small_dir))
    markers = {"broadcast": "BroadcastHashJoin", "shuffle_hash": "ShuffledHashJoin", "sort_merge": "SortMergeJoin"}
    for strategy, marker in markers.items():
        df = flagship.passes_by_colour_with_strategy(v, t, strategy)
        plan = plan_text(df)
        assert marker in plan, strategy
        assert rows_of_spark(df) == expected


def test_saved_query_sees_later_writes(spark, small_dir):
    from kerbside.config import new_database, read_input
    from kerbside.warehouse import tables

    db = new_database(spark, "t_saved")
    tables.save_table(read_input(spark, small_dir, "vehicles"), f"{db}.vehicles")
    tables.save_table(read_input(spark, small_dir, "tests"), f"{db}.tests")
    tables.save_query(spark, "Flagship", flagship.PASSES_BY_COLOUR_SQL, database=db)
    before = rows_of_spark(tables.run_query(spark, "flagship", database=db))
    tables.replace_table(spark, spark.table(f"{db}.tests").filter("test_result <> 'P'"), f"{db}.tests")
    after = rows_of_spark(tables.run_query(spark, "FLAGSHIP", database=db))
    assert before and after == []
    try:
        tables.save_query(spark, "flagship", "SELECT nope FROM missing_table", database=db)
        raise AssertionError("bad text was saved")
    except Exception as exc:
        assert "AssertionError" not in type(exc).__name__
    assert tables.run_query(spark, "flagship", database=db).columns == ["colour", "colourcount"]


def test_aliases_bind_only_whole_identifiers(spark, small_dir):
    rows = rows_of_spark(flagship.query_with_aliases(spark, small_dir))
    assert rows == rows_of_spark(flagship.passes_by_colour(spark, small_dir))
    try:
        flagship.bind_tables(spark, "SELECT * FROM unbound_alias", {"vehicles": "x"})
        raise AssertionError("unbound alias resolved")
    except Exception as exc:
        assert "AssertionError" not in type(exc).__name__
