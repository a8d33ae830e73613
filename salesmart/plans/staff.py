"""Management-tree jobs: reporting chains and whole-team revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.revenue import REVENUE_TYPE, line_revenue
from salesmart.operators.trees import subtree_totals, walk_to_root


def employee_nodes(employee: DataFrame) -> DataFrame:
    """One node per distinct non-NULL EmployeeId: (id, parent, ambiguous).

    An id whose rows disagree on ReportsTo (NULL counting as a value) is
    ambiguous and gets a NULL parent.
    """
    per = employee.where(F.col("EmployeeId").isNotNull()).select(
        "EmployeeId", "ReportsTo"
    ).distinct()
    nodes = per.groupBy("EmployeeId").agg(
        F.count(F.lit(1)).alias("versions"), F.max("ReportsTo").alias("parent")
    )
    ambiguous = F.col("versions") > 1
    return nodes.select(
        F.col("EmployeeId").alias("id"),
        F.when(~ambiguous, F.col("parent")).alias("parent"),
        ambiguous.alias("ambiguous"),
    )


def employee_reporting_chain(employee: DataFrame) -> DataFrame:
    """Each employee's depth below the top and the top manager it reports up to."""
    walked = walk_to_root(employee_nodes(employee))
    return walked.select(
        F.col("id").alias("EmployeeId"),
        F.col("parent").alias("ManagerId"),
        F.col("depth").alias("Depth"),
        F.col("root").alias("TopManagerId"),
        F.col("broken").alias("Broken"),
    )


def manager_team_revenue(employee: DataFrame, fact: DataFrame) -> DataFrame:
    """Revenue of each employee's whole team (itself plus everyone below it).

    Direct revenue is summed per employee first and then passed up the tree,
    so sales rows are never joined to it.
    """
    direct = fact.where(F.col("Employee_EmployeeId").isNotNull()).groupBy(
        F.col("Employee_EmployeeId").alias("id")
    ).agg(F.sum(line_revenue()).cast(REVENUE_TYPE).alias("sold"))
    revenue = F.coalesce("sold", F.lit(0).cast(REVENUE_TYPE)).alias("revenue")
    nodes = employee_nodes(employee).join(direct, "id", "left")
    teams = subtree_totals(nodes.select("id", "parent", "ambiguous", revenue), "revenue")
    return teams.select(
        F.col("id").alias("EmployeeId"),
        (F.col("members") - 1).alias("TeamSize"),
        F.col("revenue").alias("DirectRevenue"),
        F.col("total").alias("TeamRevenue"),
    )
