"""Names that are probably one name written differently."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from salesmart.session import kept

KINDS = {"artist": "Name", "album": "Title", "track": "Name"}


@F.pandas_udf(StringType())
def compared_form(names: pd.Series) -> pd.Series:
    """Names without accents, case and extra white space."""
    plain = names.map(lambda name: "".join(c for c in unicodedata.normalize("NFD", name) if not unicodedata.combining(c)))
    return plain.map(lambda name: " ".join(name.lower().split()))


def catalogue_name_variants(tables: dict[str, DataFrame]) -> DataFrame:
    """All pairs of different names of a kind whose compared forms differ in at most one character.

    Both names must hold the same digits, so that volumes stay apart.  Two forms one
    edit apart are equal once one character, or none, is left out of each.  So forms
    meet by what is left of them, not each with each, and every meeting is checked.

    A name leaves as many rests as it has characters, so they are many times the size of
    the stored names from which Spark would guess it.  All sides are therefore merged, never broadcast.
    """
    named = [tables[kind].select(F.lit(kind).alias("Kind"), F.col(column).alias("Name")) for kind, column in KINDS.items()]
    names = named[0].unionByName(named[1]).unionByName(named[2]).where("Name IS NOT NULL").distinct()
    names = kept(names.withColumn("form", compared_form("Name")), "compared-names")
    digits = F.regexp_replace("form", r"\P{Nd}", "")
    left_out = F.expr(
        "array_distinct(transform(sequence(0, char_length(form)), "
        "i -> xxhash64(if(i = 0, form, concat(substring(form, 1, i - 1), substring(form, i + 1))))))"
    )
    rests = names.select("Kind", "form").distinct().select("Kind", digits.alias("digits"), "form", F.explode(left_out).alias("rest"))
    met = rests.join(rests.withColumnRenamed("form", "other").hint("merge"), ["Kind", "digits", "rest"]).where("form < other")
    near = met.where(F.levenshtein("form", "other", 1) == 1).select("Kind", "form", "other").distinct()
    other = names.select("Kind", F.col("form").alias("other"), F.col("Name").alias("OtherName")).hint("merge")
    one = names.join(near.hint("merge"), ["Kind", "form"]).join(other, ["Kind", "other"]).withColumn("Edits", F.lit(1))
    same = names.withColumnRenamed("form", "other").join(other, ["Kind", "other"]).where("Name < OtherName")
    both = one.select("Kind", "Name", "OtherName", "Edits").unionByName(same.select("Kind", "Name", "OtherName", F.lit(0).alias("Edits")))
    return both.select("Kind", F.least("Name", "OtherName").alias("NameA"), F.greatest("Name", "OtherName").alias("NameB"), "Edits")
