"""The staff file: departments, the management hierarchy and team sizes.

The hierarchy is walked with Spark joins, never by collecting it: each round
joins every unresolved employee to the state of the manager it points at and
then points two steps further (pointer doubling), so a chain of length L is
resolved in about log2(L) rounds. Chains that end at a manager missing from the
file are 'broken'; chains longer than the number of employees revisit someone
and are cycles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.config import cut_lineage, read_input
from kerbside.functions.text import department_key
from kerbside.operators.aggregates import distinct_rows
from kerbside.sources.files import read_csv

STAFF_COLUMNS = {
    "employee_id": "bigint",
    "full_name": "string",
    "department": "string",
    "job_title": "string",
    "salary": "int",
    "hire_date": "date",
    "manager_id": "bigint",
    "email": "string",
}


def _staff(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_rows(read_input(spark, data_dir, "staff"), "employee_id")


STAFF_BY_DEPARTMENT_SQL = """
WITH s AS (SELECT DISTINCT * FROM staff),
k AS (SELECT *, lower(regexp_replace(trim(department), ' {2,}', ' ', 'g')) AS d FROM s)
SELECT CASE WHEN d IS NULL OR d = '' THEN 'unknown' ELSE d END AS department_key,
       count(*) AS n_staff, avg(salary) AS avg_salary, min(hire_date) AS first_hire_date
FROM k GROUP BY 1
"""


def staff_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _staff(spark, data_dir)
    return s.groupBy(department_key(F.col("department")).alias("department_key")).agg(
        F.count(F.lit(1)).alias("n_staff"),
        F.avg("salary").alias("avg_salary"),
        F.min("hire_date").alias("first_hire_date"),
    )


# Walk every employee's chain one step at a time, stopping before a revisit.
_STAFF_WALK_SQL = """
WITH RECURSIVE s AS (SELECT DISTINCT employee_id, manager_id, salary FROM staff),
walk(emp, cur, mgr, steps, path) AS (
  SELECT employee_id, employee_id, manager_id, 0, [employee_id] FROM s
  UNION ALL
  SELECT w.emp, s.employee_id, s.manager_id, w.steps + 1, list_append(w.path, s.employee_id)
  FROM walk w JOIN s ON s.employee_id = w.mgr
  WHERE NOT list_contains(w.path, s.employee_id)),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY emp ORDER BY steps DESC) AS rn FROM walk)
         WHERE rn = 1),
status AS (
  SELECT l.emp AS employee_id,
         CASE WHEN l.mgr IS NULL THEN 'ok'
              WHEN l.mgr NOT IN (SELECT employee_id FROM s) THEN 'broken' ELSE 'cycle' END AS status,
         l.steps, l.cur
  FROM last l)
"""

STAFF_REPORTING_DEPTH_SQL = _STAFF_WALK_SQL + """
SELECT s.employee_id, s.manager_id,
       CAST(CASE WHEN st.status = 'ok' THEN st.steps END AS INTEGER) AS depth,
       CASE WHEN st.status = 'ok' THEN st.cur END AS top_id, st.status
FROM s JOIN status st ON s.employee_id = st.employee_id
"""

STAFF_HEADCOUNT_ROLLUP_SQL = _STAFF_WALK_SQL + """,
ok AS (SELECT s.* FROM s JOIN status st ON s.employee_id = st.employee_id WHERE st.status = 'ok'),
below AS (SELECT w.cur AS boss, w.emp FROM walk w JOIN ok ON ok.employee_id = w.emp WHERE w.steps > 0)
SELECT ok.employee_id,
       (SELECT count(*) FROM ok c WHERE c.manager_id = ok.employee_id) AS n_direct,
       (SELECT count(*) FROM below b WHERE b.boss = ok.employee_id) AS n_total,
       (SELECT sum(x.salary) FROM ok x WHERE x.employee_id = ok.employee_id
           OR x.employee_id IN (SELECT b.emp FROM below b WHERE b.boss = ok.employee_id)) AS team_salary
FROM ok
"""


def reporting_depth(spark: SparkSession, staff: DataFrame) -> DataFrame:
    """employee_id, manager_id, depth, top_id, status for every employee."""
    people = staff.select("employee_id", "manager_id")
    n = people.count()
    known = people.select(F.col("employee_id").alias("_known"))
    start = people.join(known, people["manager_id"] == known["_known"], "left")
    status = (
        F.when(F.col("manager_id").isNull(), "ok").when(F.col("_known").isNull(), "broken").otherwise("active")
    )
    state = start.select(
        "employee_id", "manager_id", status.alias("status"),
        F.when(status == "active", F.col("manager_id")).alias("ptr"),
        F.when(status == "active", F.lit(1)).alias("dist"),
        F.when(status == "ok", F.col("employee_id")).alias("top_id"),
        F.when(status == "ok", F.lit(0)).alias("depth"),
    )
    state = cut_lineage(spark, state)
    # Distances double each round and a walk longer than the file is a cycle, so this ends.
    while state.filter(F.col("status") == "active").limit(1).count():
        look = state.select(
            F.col("employee_id").alias("_p"), F.col("status").alias("_ps"), F.col("ptr").alias("_pp"),
            F.col("dist").alias("_pd"), F.col("top_id").alias("_pt"), F.col("depth").alias("_pdep"),
        )
        active = state.filter(F.col("status") == "active")
        done = state.filter(F.col("status") != "active")
        j = active.join(look, active["ptr"] == look["_p"], "left")
        walked = F.col("dist") + F.col("_pd")
        new_status = (
            F.when(F.col("_ps").isin("ok", "broken", "cycle"), F.col("_ps"))
            .when(walked > n, "cycle")
            .otherwise("active")
        )
        stepped = j.select(
            "employee_id", "manager_id", new_status.alias("status"),
            F.when(new_status == "active", F.col("_pp")).alias("ptr"),
            F.when(new_status == "active", walked).alias("dist"),
            F.when(new_status == "ok", F.col("_pt")).alias("top_id"),
            F.when(new_status == "ok", F.col("dist") + F.col("_pdep")).alias("depth"),
        )
        state = cut_lineage(spark, done.unionByName(stepped))
    return state.select(
        "employee_id", "manager_id", F.col("depth").cast("int").alias("depth"), "top_id", "status"
    )


def staff_reporting_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting_depth(spark, _staff(spark, data_dir))


def headcount_rollup(spark: SparkSession, staff: DataFrame) -> DataFrame:
    """Direct reports, all reports and team salary for every employee with an 'ok' chain.

    Teams are summed bottom-up one depth level at a time: the totals of level
    d + 1 are grouped by manager and added to level d. Each level's rows are
    materialised once, so the work is linear in the number of employees.
    """
    depth = reporting_depth(spark, staff).filter(F.col("status") == "ok").select("employee_id", "depth")
    people = staff.join(depth, "employee_id").select(
        "employee_id", "manager_id", "depth", F.col("salary").cast("bigint").alias("salary")
    )
    people = cut_lineage(spark, people)
    max_depth = people.agg(F.max("depth")).collect()[0][0]
    if max_depth is None:
        return spark.createDataFrame([], "employee_id bigint, n_direct bigint, n_total bigint, team_salary bigint")
    levels = []
    below = None
    for d in range(max_depth, -1, -1):
        level = people.filter(F.col("depth") == d)
        if below is None:
            level = level.select(
                "employee_id", "manager_id",
                F.lit(0).cast("bigint").alias("n_direct"),
                F.lit(0).cast("bigint").alias("n_total"),
                F.col("salary").alias("sal_sum"),
                F.when(F.col("salary").isNotNull(), 1).otherwise(0).cast("bigint").alias("sal_cnt"),
            )
        else:
            up = below.groupBy(F.col("manager_id").alias("employee_id")).agg(
                F.count(F.lit(1)).alias("_nd"),
                F.sum(F.col("n_total") + 1).alias("_nt"),
                F.sum("sal_sum").alias("_ss"),
                F.sum("sal_cnt").alias("_sc"),
            )
            level = level.join(up, "employee_id", "left").select(
                "employee_id", "manager_id",
                F.coalesce("_nd", F.lit(0)).cast("bigint").alias("n_direct"),
                F.coalesce("_nt", F.lit(0)).cast("bigint").alias("n_total"),
                (F.coalesce("salary", F.lit(0)) + F.coalesce("_ss", F.lit(0))).cast("bigint").alias("sal_sum"),
                (F.when(F.col("salary").isNotNull(), 1).otherwise(0) + F.coalesce("_sc", F.lit(0))).cast("bigint").alias("sal_cnt"),
            )
        below = cut_lineage(spark, level)
        levels.append(below)
    out = levels[0]
    for lv in levels[1:]:
        out = out.unionByName(lv)
    return out.select(
        "employee_id", "n_direct", "n_total",
        F.when(F.col("sal_cnt") > 0, F.col("sal_sum")).alias("team_salary"),
    )


def staff_headcount_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return headcount_rollup(spark, _staff(spark, data_dir))


def department_members(spark: SparkSession, csv_path: str, department: str = "Engineering") -> DataFrame:
    """Read a headed staff CSV with inferred types and keep one department exactly.

    Shows the first rows of the file and prints how many records were read.
    Inferred column types are cast back to the staff file's own types.
    """
    df = read_csv(spark, csv_path, infer=True)
    df.show()
    print(f"records read: {df.count()}")
    typed = df.select(*[F.col(c).cast(t).alias(c) for c, t in STAFF_COLUMNS.items()])
    members = typed.filter(F.col("department") == department)
    members.show()
    return members
