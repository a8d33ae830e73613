"""Mix sources to target weights by repeating and leaving out documents.

Each source's words are summed.  Its target follows from its weight, and the rate
is the target over what the source has.  A document is taken floor(rate) times,
and once more with the probability of the fraction, drawn from a hash of its key,
so reruns take the same documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.groups import with_group
from salesmart.llm.shared import stored

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str):
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def _source_key(source: str):
    """A source's name such that null is a value of its own."""
    return F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))


def source_sizes(sized: DataFrame, source: str = "source", size: str = "size") -> DataFrame:
    """Stored table per source: ``source_key``, ``source``, ``source_documents``, ``source_size``."""
    totals = sized.groupBy(_source_key(source).alias("source_key"), F.col(source).alias("source")).agg(
        F.count(F.lit(1)).alias("source_documents"), F.sum(size).alias("source_size")
    )
    return stored(totals, "source-sizes")


def weights_in_turn(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Add ``weight``: the given ones in turn, by the sources' names in code point order, null last."""
    ordered = sources.orderBy(F.col("source").asc_nulls_last())
    numbered = ordered.rdd.zipWithIndex().map(lambda pair: (*pair[0], float(weights[pair[1] % len(weights)])))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in sources.schema)
    return stored(sources.sparkSession.createDataFrame(numbered, f"{fields}, weight double"), "source-weights")


def target_sizes(weighted: DataFrame, share: float, most: float) -> DataFrame:
    """Add ``target`` and ``rate`` to sources with a size and a weight.

    The targets add up to ``share`` times all sizes and follow the weights, but
    none exceeds ``most`` times its source's size; the excess goes to the others
    by weight.  If all sources reach that limit, less than the share is taken.
    """
    full = F.col("source_size") * most
    total = weighted.agg(F.sum("source_size")).first()[0] or 0
    unit, before = 0.0, None
    while unit != before:  # each pass fills further sources, so this ends
        reached = F.lit(unit) * F.col("weight") >= full
        filled, weight = weighted.agg(
            F.coalesce(F.sum(F.when(reached, full)), F.lit(0.0)), F.coalesce(F.sum(F.when(~reached, F.col("weight"))), F.lit(0.0))
        ).first()
        before, unit = unit, (share * total - filled) / weight if weight else float("inf")
    target = F.least(F.lit(unit) * F.col("weight"), full)
    rate = F.when(F.col("source_size") > 0, target / F.col("source_size")).otherwise(0.0)
    return weighted.withColumn("target", target).withColumn("rate", F.least(rate, F.lit(float(most))))


def with_copies(documents: DataFrame, targets: DataFrame, key: str = "doc_id", source: str = "source", seed: int = 0) -> DataFrame:
    """Add to each document its source's figures and ``copies``, how often the mix takes it.

    Rows with equal keys draw alike, and so do all rows with a null key.
    """
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key)), 11) * F.lit(2.0**-53)
    keyed = documents.withColumn("source_key", _source_key(source))
    joined = with_group(keyed, targets.drop("source"), "source_key", "source_documents")
    whole = F.floor("rate")
    return joined.withColumn("copies", whole + (draw < F.col("rate") - whole).cast("long")).drop("source_key")


def mix(documents: DataFrame, weights: Sequence[float], share: float, most: float, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The mixed documents: the columns of ``documents``, each row as often as it is taken.

    Null texts have no words; sources without words are left out.  An empty table
    gives an empty mix.
    """
    sized = documents.select(F.col(source).alias("source"), word_count(text).alias("size"))
    targets = target_sizes(weights_in_turn(source_sizes(sized), weights), share, most)
    # The documents' own columns travel under other names, which no figure of a source can have.
    own = {f"own{i}": name for i, name in enumerate(documents.columns)}
    rows = documents.select(F.col(key).alias("key"), F.col(source).alias("source"), *[F.col(n).alias(o) for o, n in own.items()])
    taken = with_copies(rows, targets, "key", "source").where("copies > 0")
    repeated = taken.select(*own, F.expr("explode(sequence(1, cast(copies AS int)))").alias("copy"))
    return repeated.select(*[F.col(o).alias(n) for o, n in own.items()])
