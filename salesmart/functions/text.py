"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Missing-value tokens the store's exports use in text columns, compared after
# trimming surrounding white space, exact case.
MISSING_TOKENS = ("NULL",)
_EDGE_SPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$"


def null_if_missing(col: Column, tokens=MISSING_TOKENS) -> Column:
    """NULL for a blank value or a missing-value token; every other value unchanged."""
    trimmed = F.regexp_replace(col, _EDGE_SPACE, "")
    missing = (trimmed == "") | trimmed.isin(list(tokens))
    return F.when(missing, F.lit(None).cast("string")).otherwise(col)
