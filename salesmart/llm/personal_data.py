"""Personal data in texts: checked patterns, and boosted trees for what looks like it.

Emails, network addresses, card and telephone numbers are found by pattern and
check.  A wider generator proposes further spans, which may overlap these.  Gradient
boosted trees, fitted to a bounded sample in which the checked spans are the known
cases, judge each by its format and context; a threshold calibrated on all spans
held out from the sample selects what is added.  Everything runs as DataFrame expressions in the JVM.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.shared import stored

# The trees are fitted to at most this many proposed spans, half of them known if there are enough.
SAMPLE_SPANS = 10_000
WANTED_PRECISION = 0.95
KINDS = ("email", "ip", "card", "phone", "other")

OCTET = r"0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
# What a match holds, what a text must contain for it, and the pattern.  The
# patterns start only where a run of their characters starts, and never give back
# what they took, so long runs are read once.
PATTERNS = {
    "email": (
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    "ip": (".", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    "card": ("", r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,}+"),
    "phone": ("+", r"\+[0-9][ ().0-9-]+[0-9]"),
}
PROPOSED = (
    r"[+(]?[0-9][0-9 ().-]{6,}[0-9]"
    r"|(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++(?: ?[(\[]at[)\]] ?|@)[A-Za-z0-9.-]+"
    r"|(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{16,}+"
)
CONTEXT = 12


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(match: Column) -> Column:
    """Whether the digits add up to a multiple of ten, every second one from the right doubled."""
    digits = F.split(F.reverse(_digits(match)), "(?!^)(?!$)")
    doubled = F.transform(
        digits, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d >= "5", 9).otherwise(0))
    )
    return F.aggregate(doubled, F.lit(0), lambda a, d: a + d) % 10 == 0


CHECKS = {
    "email": lambda m: F.lit(True),
    "ip": lambda m: m.rlike(rf"^{OCTET}\.{OCTET}\.{OCTET}\.{OCTET}$"),
    "card": lambda m: F.length(_digits(m)).between(14, 19) & _luhn(m),
    "phone": lambda m: F.length(_digits(m)).between(10, 15),
}


def _matches(text: Column, pattern: str) -> Column:
    """All matches from the left as (start, end, match), in characters.

    The text between the matches tells where they start.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.transform(F.split(text, pattern, -1), F.length)
    pairs = F.arrays_zip(found.alias("match"), between.alias("gap"))
    none = F.expr("cast(array() AS array<struct<start: int, end: int, match: string>>)")

    def step(done: Column, pair: Column) -> Column:
        start = done["at"] + pair["gap"]
        end = start + F.length(pair["match"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["match"].alias("match"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    named = F.filter(pairs, lambda p: p["match"].isNotNull())
    return F.aggregate(named, F.struct(F.lit(0).alias("at"), none.alias("spans")), step)["spans"]


def _checked(text: Column, kind: str) -> Column:
    """The spans of one kind as (start, kind, end), kinds as numbers in the order of ``KINDS``."""
    needed, pattern = PATTERNS[kind]
    has = text.contains(needed) if needed else text.rlike("[0-9]")
    none = F.expr("cast(array() AS array<struct<start: int, kind: int, end: int>>)")
    good = F.filter(_matches(text, pattern), lambda m: CHECKS[kind](m["match"]))
    spans = F.transform(
        good, lambda m: F.struct(m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), m["end"].alias("end"))
    )
    return F.when(has, spans).otherwise(none)


def _features() -> dict[str, Column]:
    """Format and context of a span ``match`` with the text ``before`` and ``after`` it."""
    return {
        "characters": F.length("match"),
        "digits": F.length(_digits(F.col("match"))),
        "capitals": F.length(F.regexp_replace("match", "[^A-Z]", "")),
        "separators": F.length(F.regexp_replace("match", "[^ .()-]", "")),
        "at_sign": F.col("match").contains("@").cast("int"),
        "plus": F.col("match").startswith("+").cast("int"),
        "dots": F.length(F.regexp_replace("match", "[^.]", "")),
        "digits_before": F.length(F.regexp_replace("before", "[^0-9]", "")),
        "symbols_before": F.length(F.regexp_replace("before", r"[\p{L}\p{N}\s]", "")),
        "digits_after": F.length(F.regexp_replace("after", "[^0-9]", "")),
        "symbols_after": F.length(F.regexp_replace("after", r"[\p{L}\p{N}\s]", "")),
        "ends_sentence": F.col("after").rlike(r"^[.,]").cast("int"),
    }


def _training_sample(proposed: DataFrame) -> DataFrame | None:
    """Known and unknown spans, drawn apart and weighted to their true shares; none if either is missing."""
    totals = {r["known"]: r["count"] for r in proposed.groupBy("known").count().collect()}
    if len(totals) < 2:
        return None
    taken = {known: min(total, SAMPLE_SPANS // 2) for known, total in totals.items()}
    scale = sum(taken.values()) / sum(totals.values())
    drawn = [
        proposed.where(F.col("known") == known)
        .orderBy(F.xxhash64("row", "start"), "row", "start")
        .limit(taken[known])
        .withColumn("weight", F.lit(scale * totals[known] / taken[known]))
        for known in (False, True)
    ]
    return drawn[0].union(drawn[1])


def _selected(proposed: DataFrame) -> DataFrame | None:
    """Proposed spans that the trees select; none without known and unknown spans to learn from."""
    columns = {name: column.cast("double") for name, column in _features().items()}
    features = VectorAssembler(inputCols=list(columns), outputCol="features")
    held_out = F.pmod(F.xxhash64("row", "start"), F.lit(4)) == 0
    sample = _training_sample(proposed.where(~held_out))
    if sample is None:
        return None
    label = F.col("known").cast("double").alias("label")
    sample = stored(features.transform(sample.withColumns(columns)).select("features", label, "weight"), "span-sample")
    model = GBTClassifier(maxDepth=4, maxIter=12, seed=1, cacheNodeIds=False, weightCol="weight").fit(sample)
    score = F.floor(vector_to_array("probability")[1] * 100)
    rows = features.transform(proposed.withColumns(columns))
    levels = model.transform(rows.where(held_out)).groupBy(score.alias("score")).agg(F.sum(label).alias("known"), F.count(F.lit(1)).alias("all"))
    # Over the at most 101 score levels, not over rows.
    upwards = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, 0)
    precise = levels.withColumn("precision", F.sum("known").over(upwards) / F.sum("all").over(upwards))
    threshold = precise.where(F.col("precision") >= WANTED_PRECISION).agg(F.min("score")).first()[0]
    if threshold is None:
        return None
    return model.transform(rows.where("NOT known")).where(score >= threshold).select("row", "start", "end")


def find_personal_data(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``key``, ``checked`` and ``added`` spans as arrays of (start, kind, end).

    Positions count characters, ends are exclusive, kinds number ``KINDS``.
    ``checked`` holds emails, addresses, card and telephone numbers that pass their
    checks, by start and kind; ``added`` what the trees select besides.  Null and
    empty texts have neither, and repeated rows each have their own.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    spans = F.array_sort(F.concat(*[_checked(F.col("text"), kind) for kind in PATTERNS]))
    wide = F.when(F.col("text").rlike("[0-9@]|[(\\[]at[)\\]]"), _matches(F.col("text"), PROPOSED))
    around = F.transform(
        wide,
        lambda m: F.struct(
            m["start"].alias("start"),
            m["end"].alias("end"),
            m["match"].alias("match"),
            F.substring(F.col("text"), F.greatest(m["start"] - CONTEXT + 1, F.lit(1)), F.least(m["start"], F.lit(CONTEXT))).alias("before"),
            F.substring(F.col("text"), m["end"] + 1, F.lit(CONTEXT)).alias("after"),
        ),
    )
    read = documents.select(F.col(key).alias("key"), whole.alias("text"), F.monotonically_increasing_id().alias("row"))
    found = stored(read.select("key", "row", spans.alias("checked"), around.alias("proposed")), "personal-data")
    proposed = found.select("row", "checked", F.explode("proposed").alias("p")).select(
        "row", "p.*", F.exists("checked", lambda c: (c["start"] < F.col("p.end")) & (c["end"] > F.col("p.start"))).alias("known")
    )
    chosen = _selected(proposed)
    none = F.expr("cast(array() AS array<struct<start: int, kind: int, end: int>>)")
    if chosen is None:
        return found.select(F.col("key").alias(key), "checked", none.alias("added"))
    other = F.struct("start", F.lit(KINDS.index("other")).alias("kind"), "end")
    added = chosen.groupBy("row").agg(F.array_sort(F.collect_list(other)).alias("added"))
    return found.join(added, "row", "left").select(F.col("key").alias(key), "checked", F.coalesce("added", none).alias("added"))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")
