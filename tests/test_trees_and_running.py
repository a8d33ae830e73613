"""Management-tree walks and the blocked running max, against brute force."""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import functions as F
from salesmart.plans.staff import employee_reporting_chain, manager_team_revenue
from salesmart.plans.quality import late_invoices

EMP = "EmployeeId bigint, ReportsTo bigint"


def _employees(spark, pairs):
    return spark.createDataFrame(pairs, EMP)


def test_reporting_chain_cases(spark):
    # 1 top; 2,3 under 1; 4 under 3; 5 under missing 99; 6<->7 cycle; 8 ambiguous; 9 under 8
    pairs = [(1, None), (2, 1), (3, 1), (4, 3), (5, 99), (6, 7), (7, 6), (8, 1), (8, 2), (9, 8),
             (None, 1), (4, 3)]
    out = {r["EmployeeId"]: r for r in employee_reporting_chain(_employees(spark, pairs)).collect()}
    assert (out[1]["Depth"], out[1]["TopManagerId"], out[1]["Broken"]) == (0, 1, False)
    assert (out[4]["Depth"], out[4]["TopManagerId"], out[4]["ManagerId"]) == (2, 1, 3)
    for broken in (5, 6, 7, 8, 9):
        assert out[broken]["Broken"] and out[broken]["Depth"] is None
    assert len(out) == 9


def _brute_team(pairs, revenue):
    parent = {}
    for e, m in pairs:
        if e is not None:
            parent.setdefault(e, set()).add(m)
    nodes = set(parent)
    team = {n: set() for n in nodes}
    for y in nodes:
        seen, cur = {y}, y
        while len(parent[cur]) == 1:
            nxt = next(iter(parent[cur]))
            if nxt is None or nxt not in nodes or nxt in seen:
                if nxt in seen and nxt != y:
                    pass
                break
            team[nxt].add(y)
            seen.add(nxt)
            cur = nxt
    return {
        n: (len(team[n]), revenue.get(n, 0), revenue.get(n, 0) + sum(revenue.get(y, 0) for y in team[n]))
        for n in nodes
    }


def test_team_revenue_matches_brute_force(spark):
    pairs = [(1, None), (2, 1), (3, 1), (4, 3), (5, 4), (6, 99), (7, 5)]
    sales = [(1, 2, 1, decimal.Decimal("1.00")), (2, 4, 2, decimal.Decimal("2.50")),
             (3, 5, 1, decimal.Decimal("3.00")), (4, 7, 1, None), (5, None, 1, decimal.Decimal("9.00")),
             (6, 6, 1, decimal.Decimal("4.00"))]
    fact = spark.createDataFrame(
        sales, "InvoiceLineId bigint, Employee_EmployeeId bigint, Quantity bigint, UnitPrice decimal(10,2)"
    )
    got = {r["EmployeeId"]: (r["TeamSize"], r["DirectRevenue"], r["TeamRevenue"])
           for r in manager_team_revenue(_employees(spark, pairs), fact).collect()}
    rev = {}
    for _, e, q, p in sales:
        if e is not None and p is not None:
            rev[e] = rev.get(e, 0) + q * p
    want = _brute_team(pairs, rev)
    assert got == {k: (a, decimal.Decimal(b), decimal.Decimal(c)) for k, (a, b, c) in want.items()}
    assert got[1][2] == decimal.Decimal("1.00") + decimal.Decimal("5.00") + decimal.Decimal("3.00")


def test_team_revenue_over_deep_chains_and_cycles(spark):
    import random

    rnd = random.Random(5)
    chain = [(i, i - 1 if i > 1 else None) for i in range(1, 41)]
    # Two cycles with teams below them, and an employee who reports to itself.
    cycles = [(101, 102), (102, 103), (103, 101), (104, 102), (105, 104), (110, 111), (111, 110), (120, 120), (121, 120)]
    spread = [(200 + i, 200 + rnd.randrange(i) if i else None) for i in range(60)]
    # An employee whose rows disagree on the manager, with a team.
    pairs = chain + cycles + spread + [(300, 1), (300, 2), (301, 300)]
    price = decimal.Decimal("1.00")
    fact = spark.createDataFrame(
        [(e, e % 7, price) for e, _ in pairs if e != 300],
        "Employee_EmployeeId bigint, Quantity bigint, UnitPrice decimal(10,2)",
    )
    got = {r["EmployeeId"]: (r["TeamSize"], r["DirectRevenue"], r["TeamRevenue"])
           for r in manager_team_revenue(_employees(spark, pairs), fact).collect()}
    managers = {}
    for e, m in pairs:
        managers.setdefault(e, set()).add(m)
    teams = {e: set() for e in managers}
    for e in managers:
        at, passed = e, set()
        while len(managers[at]) == 1 and (up := next(iter(managers[at]))) is not None and up not in passed:
            passed.add(up)
            at = up
        for manager in passed - {e}:
            teams[manager].add(e)
    own = {e: 0 if e == 300 else e % 7 for e in managers}
    assert got == {e: (len(t), own[e], own[e] + sum(own[x] for x in t)) for e, t in teams.items()}


def test_late_invoices_flags_only_late_rows(spark):
    d = dt.datetime
    rows = [(1, d(2020, 1, 1)), (2, d(2020, 1, 10)), (3, d(2020, 1, 9, 1)), (4, d(2019, 12, 1)),
            (4, d(2019, 12, 1)), (5, None), (6, d(2020, 1, 11))]
    inv = spark.createDataFrame(rows, "InvoiceId bigint, InvoiceDate timestamp_ntz")
    out = {r["InvoiceId"]: r["LagSeconds"] for r in late_invoices(inv).collect()}
    assert out == {4: int((d(2020, 1, 10) - d(2019, 12, 1)).total_seconds())}
