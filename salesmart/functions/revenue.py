"""Money arithmetic on sales lines, kept in exact decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Sums of money are reported as decimal(38,2): exact, and wide enough for any
# realistic total of decimal(10,2) prices times bigint quantities.
REVENUE_TYPE = T.DecimalType(38, 2)


def line_revenue(quantity: Column | str = "Quantity", price: Column | str = "UnitPrice") -> Column:
    """Quantity times the price on the sale, exact; NULL if either is NULL."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(price) if isinstance(price, str) else price
    return q.cast(T.DecimalType(20, 0)) * p


def revenue_sum(expr: Column) -> Column:
    """Exact decimal sum skipping NULLs; NULL when every input is NULL."""
    return F.sum(expr).cast(REVENUE_TYPE)


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double; NULL on NULL input or a zero denominator."""
    return F.when(denominator != 0, numerator.cast("double") / denominator.cast("double"))
