"""Staff hierarchy queries against a plain-Python walk of the same rows."""

from __future__ import annotations

import datetime
import os

import pytest

from kerbside.config import read_input
from kerbside.plans import staff


def walk(people):
    """employee -> (depth, top, status) by following managers one step at a time."""
    managers = {e: m for e, m in people.items()}
    out = {}
    for e in people:
        seen = {e}
        cur, steps = e, 0
        while True:
            m = managers[cur]
            if m is None:
                out[e] = (steps, cur, "ok")
                break
            if m not in managers:
                out[e] = (None, None, "broken")
                break
            if m in seen:
                out[e] = (None, None, "cycle")
                break
            seen.add(m)
            cur, steps = m, steps + 1
    return out


def rollup(people, salaries, status):
    ok = {e for e, s in status.items() if s[2] == "ok"}
    children = {}
    for e in ok:
        m = people[e]
        if m is not None:
            children.setdefault(m, []).append(e)
    out = {}
    for e in ok:
        stack, team = list(children.get(e, [])), []
        while stack:
            x = stack.pop()
            team.append(x)
            stack.extend(children.get(x, []))
        sal = [salaries[x] for x in team + [e] if salaries[x] is not None]
        out[e] = (len(children.get(e, [])), len(team), sum(sal) if sal else None)
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def staff_rows(request, spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    rows = {r.employee_id: r for r in read_input(spark, d, "staff").collect()}
    return d, rows


def test_reporting_depth(spark, staff_rows):
    d, rows = staff_rows
    want = walk({e: r.manager_id for e, r in rows.items()})
    got = {r.employee_id: (r.depth, r.top_id, r.status) for r in staff.staff_reporting_depth(spark, d).collect()}
    assert got == want


def test_headcount_rollup(spark, staff_rows):
    d, rows = staff_rows
    people = {e: r.manager_id for e, r in rows.items()}
    want = rollup(people, {e: r.salary for e, r in rows.items()}, walk(people))
    got = {r.employee_id: (r.n_direct, r.n_total, r.team_salary) for r in staff.staff_headcount_rollup(spark, d).collect()}
    assert got == want


def test_cycles_and_broken_chains(spark):
    # A made-up hierarchy: 1 <- 2 <- 3, a cycle 4 <-> 5 with 6 under it, 7 under a missing manager.
    rows = [(1, None), (2, 1), (3, 2), (4, 5), (5, 4), (6, 4), (7, 99)]
    df = spark.createDataFrame(
        [(e, "n", "Sales", "t", 10, datetime.date(2020, 1, 1), m, None) for e, m in rows],
        "employee_id bigint, full_name string, department string, job_title string, salary int, "
        "hire_date date, manager_id bigint, email string",
    )
    got = {r.employee_id: (r.depth, r.top_id, r.status) for r in staff.reporting_depth(spark, df).collect()}
    assert got == walk(dict(rows))
    roll = {r.employee_id: tuple(r)[1:] for r in staff.headcount_rollup(spark, df).collect()}
    assert roll == {1: (1, 2, 30), 2: (1, 1, 20), 3: (0, 0, 10)}
