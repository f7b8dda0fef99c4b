"""Reports over the sales tables, and a check of references between all tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside.config import read_input
from kerbside.operators.distribute import distribute, tasks_for

ORDER_PRICING_SUMMARY_SQL = """
SELECT l_returnflag, l_linestatus, sum(l_quantity)::DOUBLE AS sum_qty, sum(l_extendedprice)::DOUBLE AS sum_base_price,
       sum(l_extendedprice * (1 - l_discount))::DOUBLE AS sum_disc_price,
       sum(l_extendedprice * (1 - l_discount) * (1 + l_tax))::DOUBLE AS sum_charge,
       avg(l_quantity) AS avg_qty, avg(l_extendedprice) AS avg_price, avg(l_discount) AS avg_disc, count(*) AS n_items
FROM lineitem GROUP BY l_returnflag, l_linestatus
"""


def order_pricing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantities, prices and averages of all line items by return flag and status."""
    price, tax = F.col("l_extendedprice") * (1 - F.col("l_discount")), 1 + F.col("l_tax")
    sums = {"sum_qty": F.col("l_quantity"), "sum_base_price": F.col("l_extendedprice"), "sum_disc_price": price, "sum_charge": price * tax}
    means = {"avg_qty": "l_quantity", "avg_price": "l_extendedprice", "avg_disc": "l_discount"}
    return read_input(spark, data_dir, "lineitem").groupBy("l_returnflag", "l_linestatus").agg(
        *(F.sum(c).cast("double").alias(n) for n, c in sums.items()),
        *(F.avg(c).cast("double").alias(n) for n, c in means.items()),
        F.count("*").alias("n_items"),
    )


LARGE_VOLUME_ORDERS_SQL = """
WITH q AS (SELECT l_orderkey, sum(l_quantity)::DOUBLE AS total_quantity FROM lineitem GROUP BY 1 HAVING sum(l_quantity) > 300),
c AS (SELECT DISTINCT c_custkey, c_name FROM customer)
SELECT o_orderkey, o_custkey, c_name, o_orderdate, o_totalprice, total_quantity
FROM orders JOIN q ON o_orderkey = l_orderkey LEFT JOIN c ON o_custkey = c_custkey
"""


def large_volume_orders(spark: SparkSession, data_dir: str, over: float = 300) -> DataFrame:
    """Orders of more than ``over`` units in total, with their customers."""
    totals = read_input(spark, data_dir, "lineitem").groupBy(F.col("l_orderkey").alias("o_orderkey")).agg(
        F.sum("l_quantity").cast("double").alias("total_quantity")
    )
    customers = read_input(spark, data_dir, "customer").select(F.col("c_custkey").alias("o_custkey"), "c_name").distinct()
    large = read_input(spark, data_dir, "orders").join(totals.filter(F.col("total_quantity") > over), "o_orderkey")
    return large.join(customers, "o_custkey", "left").select(
        "o_orderkey", "o_custkey", "c_name", "o_orderdate", "o_totalprice", "total_quantity"
    )


SUPPLIER_MARKET_SHARE_SQL = """
WITH o AS (SELECT DISTINCT o_orderkey, o_custkey, year(o_orderdate)::INTEGER AS order_year FROM orders WHERE o_orderdate IS NOT NULL),
c AS (SELECT DISTINCT c_custkey, r_name FROM customer JOIN nation ON c_nationkey = n_nationkey
      JOIN region ON n_regionkey = r_regionkey WHERE r_name IS NOT NULL),
s AS (SELECT DISTINCT s_suppkey, n_name FROM supplier JOIN nation ON s_nationkey = n_nationkey WHERE n_name IS NOT NULL),
m AS (SELECT r_name AS region, order_year, n_name AS nation, sum(l_extendedprice * (1 - l_discount))::DOUBLE AS revenue
      FROM lineitem JOIN o ON l_orderkey = o_orderkey JOIN c ON o_custkey = c_custkey JOIN s ON l_suppkey = s_suppkey
      WHERE l_extendedprice * (1 - l_discount) IS NOT NULL GROUP BY 1, 2, 3)
SELECT *, revenue / nullif(sum(revenue) OVER (PARTITION BY region, order_year), 0) AS share FROM m
"""


def supplier_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each supplier nation's revenue and share by customer region and order year.

    The final totals are summed over region, year and nation, so the second
    aggregation and the join with it touch few rows.
    """
    t = {n: read_input(spark, data_dir, n) for n in ("lineitem", "orders", "customer", "supplier", "nation", "region")}
    nations = t["nation"].join(t["region"], F.col("n_regionkey") == F.col("r_regionkey")).select("n_nationkey", "r_name")
    customers = t["customer"].join(nations, F.col("c_nationkey") == F.col("n_nationkey")).select("c_custkey", "r_name")
    suppliers = t["supplier"].join(t["nation"], F.col("s_nationkey") == F.col("n_nationkey")).select("s_suppkey", "n_name")
    orders = t["orders"].select("o_orderkey", "o_custkey", F.year("o_orderdate").alias("order_year"))
    items = t["lineitem"].select("l_orderkey", "l_suppkey", (F.col("l_extendedprice") * (1 - F.col("l_discount"))).alias("revenue"))
    sold = (
        items.join(orders.distinct(), F.col("l_orderkey") == F.col("o_orderkey"))
        .join(customers.distinct(), F.col("o_custkey") == F.col("c_custkey"))
        .join(suppliers.distinct(), F.col("l_suppkey") == F.col("s_suppkey"))
        .dropna(subset=["revenue", "order_year", "r_name", "n_name"])
        .groupBy(F.col("r_name").alias("region"), "order_year", F.col("n_name").alias("nation"))
        .agg(F.sum("revenue").cast("double").alias("revenue"))
    )
    markets = sold.groupBy("region", "order_year").agg(F.sum("revenue").alias("total"))
    return sold.join(markets, ["region", "order_year"]).select(
        "region", "order_year", "nation", "revenue", F.try_divide("revenue", "total").alias("share")
    )


# Child table and column, parent table and column.
REFERENCES = [
    ("tests", "vehicle_id", "vehicles", "vehicle_id"),
    ("orders", "o_custkey", "customer", "c_custkey"),
    ("lineitem", "l_orderkey", "orders", "o_orderkey"),
    ("lineitem", "l_partkey", "part", "p_partkey"),
    ("lineitem", "l_suppkey", "supplier", "s_suppkey"),
    ("customer", "c_nationkey", "nation", "n_nationkey"),
    ("supplier", "s_nationkey", "nation", "n_nationkey"),
    ("nation", "n_regionkey", "region", "r_regionkey"),
]

WAREHOUSE_REFERENCE_CHECK_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS child_table, '{k}' AS child_column, '{p}' AS parent_table, '{pk}' AS parent_column, count(*) AS n_rows,
    count(*) FILTER (WHERE {k} IS NULL) AS n_null,
    count(*) FILTER (WHERE {k} NOT IN (SELECT {pk} FROM {p} WHERE {pk} IS NOT NULL)) AS n_missing,
    count(DISTINCT {k}) FILTER (WHERE {k} NOT IN (SELECT {pk} FROM {p} WHERE {pk} IS NOT NULL)) AS n_missing_keys FROM {c}"""
    for c, k, p, pk in REFERENCES
)


def warehouse_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each child table whose reference is null or names no parent.

    Children are counted per value first, so a frequent value is one row of the join.
    """

    def check(child: str, column: str, parent: str, key: str) -> DataFrame:
        values = read_input(spark, data_dir, child).groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n"))
        known = read_input(spark, data_dir, parent).select(F.col(key).alias("value"), F.lit(True).alias("known")).distinct()
        lost = F.col("value").isNotNull() & F.col("known").isNull()
        total = {"n_rows": F.lit(True), "n_null": F.col("value").isNull(), "n_missing": lost}
        return values.join(known, "value", "left").agg(
            *(F.coalesce(F.sum(F.when(c, F.col("n"))), F.lit(0)).alias(n) for n, c in total.items()),
            F.count_if(lost).alias("n_missing_keys"),
        ).select(
            F.lit(child).alias("child_table"), F.lit(column).alias("child_column"), F.lit(parent).alias("parent_table"),
            F.lit(key).alias("parent_column"), *total, "n_missing_keys",
        )

    return reduce(DataFrame.union, (check(*r) for r in REFERENCES))


CUSTOMER_COHORT_RETENTION_SQL = """
WITH o AS (SELECT o_custkey, date_trunc('quarter', o_orderdate)::DATE AS quarter, o_totalprice FROM orders
           WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL),
c AS (SELECT o_custkey, min(quarter) AS cohort FROM o GROUP BY 1),
s AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT cohort, date_diff('quarter', cohort, quarter)::INTEGER AS quarters_since, cohort_size, count(DISTINCT o.o_custkey) AS n_active,
       count(DISTINCT o.o_custkey) / cohort_size AS retention, sum(o_totalprice)::DOUBLE AS revenue
FROM o JOIN c ON o.o_custkey = c.o_custkey JOIN s USING (cohort) GROUP BY cohort, quarter, cohort_size
"""


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers by the quarter of their first order: how many order in later quarters, and for how much."""
    quarter = F.date_trunc("quarter", "o_orderdate").cast("date")
    active = (
        read_input(spark, data_dir, "orders").filter("o_custkey IS NOT NULL AND o_orderdate IS NOT NULL")
        .groupBy("o_custkey", quarter.alias("quarter")).agg(F.sum("o_totalprice").alias("spent"))
    )
    cohort = F.min("quarter").over(Window.partitionBy("o_custkey"))
    counted = active.withColumn("cohort", cohort).groupBy("cohort", "quarter").agg(
        F.count("*").alias("n_active"), F.sum("spent").cast("double").alias("revenue")
    )
    since = 4 * (F.year("quarter") - F.year("cohort")) + F.quarter("quarter") - F.quarter("cohort")
    # All of a cohort's customers ordered in its first quarter.
    size = F.max(F.when(F.col("quarter") == F.col("cohort"), F.col("n_active"))).over(Window.partitionBy("cohort"))
    return counted.select(
        "cohort", since.cast("int").alias("quarters_since"), size.alias("cohort_size"), "n_active",
        (F.col("n_active") / size).alias("retention"), "revenue",
    )


PARTS_BOUGHT_TOGETHER_SQL = """
WITH i AS (SELECT DISTINCT l_orderkey AS o, l_partkey AS p FROM lineitem WHERE l_partkey IS NOT NULL),
n AS (SELECT p, count(*) AS n FROM i GROUP BY p),
c AS (SELECT a.p AS part_a, b.p AS part_b, count(*) AS n_orders FROM i a JOIN i b ON a.o = b.o AND a.p < b.p GROUP BY 1, 2 HAVING count(*) >= 2)
SELECT part_a, part_b, x.p_name AS name_a, y.p_name AS name_b, n_orders,
       n_orders * (SELECT count(DISTINCT o) FROM i) / (na.n * nb.n) AS lift
FROM c JOIN n na ON part_a = na.p JOIN n nb ON part_b = nb.p LEFT JOIN part x ON part_a = x.p_partkey LEFT JOIN part y ON part_b = y.p_partkey
"""


def parts_bought_together(spark: SparkSession, data_dir: str, least_orders: int = 2) -> DataFrame:
    """Pairs of parts in at least ``least_orders`` common orders, and how much more often than by chance."""
    lines = read_input(spark, data_dir, "lineitem").filter("l_partkey IS NOT NULL").select(
        F.col("l_orderkey").alias("order"), F.col("l_partkey").alias("part")
    )
    # A task that pairs the items of its orders counts nearly as many pairs, so it gets few orders.
    tasks = tasks_for(lines)
    items = distribute(lines, tasks, ["order"]).distinct()
    n_all = items.select("order").distinct().count()
    names = read_input(spark, data_dir, "part").select(F.col("p_partkey").alias("part"), F.col("p_name").alias("name"))
    parts = items.groupBy("part").agg(F.count("*").alias("n")).filter(F.col("n") >= least_orders).join(names, "part", "left")
    # A part in too few orders has no pair to report.
    frequent = distribute(items.join(parts.select("part"), "part", "left_semi"), tasks, ["order"])
    a, b = (frequent.select("order", F.col("part").alias(f"part_{side}")) for side in "ab")
    pairs = a.join(b, "order").filter("part_a < part_b").groupBy("part_a", "part_b").agg(F.count("*").alias("n_orders"))
    found = pairs.filter(F.col("n_orders") >= least_orders)
    for side in "ab":
        found = found.join(parts.toDF(f"part_{side}", f"n_{side}", f"name_{side}"), f"part_{side}")
    lift = F.col("n_orders").cast("double") * n_all / (F.col("n_a").cast("double") * F.col("n_b"))
    return found.select("part_a", "part_b", "name_a", "name_b", "n_orders", lift.alias("lift"))
