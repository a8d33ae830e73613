"""Find the cheapest edits that give every conversation a trainable structure.

A trainable conversation has an optional system turn, then user and assistant in
turn, each user answered.  Rows may be kept, given another role, deleted or
inserted; blank and repeated rows must go.  What each edit costs is in ``COST``.

Edits are chosen by a shortest path through rows and grammar states in which one
integer weighs everything: its high digits hold the cost, its low digits the
letters of the edits in order, padded with zeros at the end.  The least integer is
thus the cheapest repair, and of equally cheap ones the first in the alphabet.  The
path is followed from the last row to the first, ``BLOCK`` rows at a time: between
blocks only the order of the states' best endings matters, so their letters are
replaced by a rank.  This is exact, because the letters of a block end in one that
uses up a row and none is thus the beginning of another, and it keeps the integers
short in conversations of any length.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from salesmart.llm.columnar import releasing
from salesmart.llm.shared import stored

WHITE = " \t\n\x0b\x0c\r"
COST = {"K": 0, "R": 3, "D": 4, "I": 3}
UNFINISHED = 3
ROLE = {"u": "user", "a": "assistant"}
FAULTS = ("blank", "duplicate", "truncated")

# What a role's initial leads to: at the start, after the system turn, after a
# user turn, and after an answer.  A conversation may end where ENDS says so.
STEPS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
ENDS = (True, False, False, True)

LETTERS = " DIKR"
DIGIT = 3
RANK = 2
RANKS = (1 << RANK) - 1
BLOCK = 64
# A row takes one letter, and up to two rows are inserted before it or at the end.
WIDTH = DIGIT * 3 * (BLOCK + 1)
MASK = (1 << WIDTH) - 1
NEVER = 1 << 62


def _then(letter: str, extra: int, rest: int) -> int:
    """The weight of an edit followed by ``rest``: its cost added, its letter put first."""
    body, rank = rest >> RANK, rest & RANKS
    letters = (body & MASK) >> DIGIT | LETTERS.index(letter) << (WIDTH - DIGIT)
    return (((body >> WIDTH) + COST[letter] + extra) << WIDTH | letters) << RANK | rank


def _with_inserts(best: list[int]) -> list[int]:
    """The best weights of all states once rows may also be inserted first."""
    answer = min(best[2], _then("I", 0, best[3]))
    asked = min(best[3], _then("I", 0, best[2]))
    return [min(best[0], _then("I", 0, answer)), min(best[1], _then("I", 0, answer)), answer, asked]


def _before(initial: str, fault: str, rest: list[int]) -> list[int]:
    """The best weights of all states before a row, given those after it."""
    best = []
    for state, steps in enumerate(STEPS):
        ways = [_then("D", 0, rest[state])]
        if fault not in ("b", "d"):
            extra = UNFINISHED if fault == "t" else 0
            ways += [_then("R", extra, rest[after]) for role, after in steps.items() if role in ROLE]
            if initial in steps:
                ways.append(_then("K", extra, rest[steps[initial]]))
        best.append(min(ways))
    return _with_inserts(best)


def _letters(weight: int) -> str:
    digits = weight >> RANK & MASK
    return "".join(LETTERS[digits >> at & 7] for at in range(WIDTH - DIGIT, -1, -DIGIT)).rstrip()


def cheapest_edits(initials: str, faults: str) -> tuple[int, str]:
    """(cost, letters of the edits) for rows given by role initial and fault.

    Faults are ``b``, ``d``, ``t`` for blank, duplicate, truncated, or another
    character.  Letters: K keeps, R changes the role, D deletes, I inserts.
    """
    best = _with_inserts([(0 if end else NEVER) << (WIDTH + RANK) for end in ENDS])
    blocks = []
    for end in range(len(initials), 0, -BLOCK):
        if end < len(initials):
            order = sorted(set(best))
            blocks.append([(_letters(weight), weight & RANKS) for weight in order])
            best = [weight >> (WIDTH + RANK) << (WIDTH + RANK) | order.index(weight) for weight in best]
        for at in range(end - 1, max(0, end - BLOCK) - 1, -1):
            best = _before(initials[at], faults[at], best)
    text, rank = [_letters(best[0])], best[0] & RANKS
    for block in reversed(blocks):
        letters, rank = block[rank]
        text.append(letters)
    return best[0] >> (WIDTH + RANK), "".join(text)


_remembered = functools.lru_cache(maxsize=20_000)(cheapest_edits)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _batches(rows: Iterator[tuple], schema: pa.Schema, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Rows as batches of a few megabytes of text."""
    some, size = [], 0
    for row in rows:
        some.append(row)
        size += 64 + sum(len(v) for v in row if isinstance(v, str))
        if size > most:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), schema)], schema=schema)
            some, size = [], 0
    if some:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), schema)], schema=schema)


def _summary(rows: Iterator[tuple]) -> Iterator[tuple]:
    """One row per conversation from its rows in order, of which only two letters each are kept."""
    for conversation, turns in itertools.groupby(rows, key=lambda row: row[0]):
        initials, faults, first, last, distinct = [], [], None, None, 0
        for _, turn, initial, fault in turns:
            initials.append(initial)
            faults.append(fault)
            if turn is not None and turn != last:
                first, last, distinct = turn if first is None else first, turn, distinct + 1
        codes, kinds = "".join(initials), "".join(faults)
        gaps = 0 if first is None else last - first + 1 - distinct
        illegal = sum(pair not in (("s", "u"), ("u", "a"), ("a", "u")) for pair in itertools.pairwise(codes))
        find = _remembered if len(codes) <= BLOCK else cheapest_edits
        yield conversation, gaps, *(kinds.count(f[0]) for f in FAULTS), illegal, *find(codes, kinds)


def _arranged(rows: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """The columns in use, with nulls as empty texts and a digest that orders rows of one turn."""
    told = rows.select(
        F.col(conversation).alias("conversation"),
        F.col(turn).cast("long").alias("turn"),
        F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    return told.withColumn("digest", F.unhex(F.sha2("text", 256)))


def plan_repairs(
    rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """Per conversation: its faults and the cheapest edits that repair it.

    Columns: ``conversation``, ``gaps`` (turn numbers missing between the first
    and the last), ``blank``, ``duplicate`` and ``truncated`` rows (each row's
    first fault in this order counts), ``illegal`` (neighbours whose roles may not
    follow each other), ``cost`` and ``audit`` (the letters of the edits).

    Rows are ordered by turn, null turns first, and within a turn by role and the
    text's SHA-256.  A null role or text counts as empty; rows with a null
    conversation form one.  Repeated rows are duplicates; other columns are
    ignored; an empty table gives an empty result.  A conversation is planned in
    one task, which holds two letters per row; its texts stay behind.
    """
    seen = F.rtrim("text", F.lit(WHITE))
    last = F.substring(seen, -1, 1)
    marked = _arranged(rows, conversation, turn, role, text).select(
        "conversation",
        "turn",
        "role",
        "digest",
        F.when(seen == "", "b").when(last.isin(".", "!", "?"), "-").otherwise("t").alias("fault"),
    )
    alike = Window.partitionBy("conversation", "role", "digest").orderBy("turn")
    again = (F.row_number().over(alike) > 1) & (F.col("fault") != "b")
    initial = F.when(F.col("role") == "", "-").otherwise(F.substring("role", 1, 1))
    ordered = (
        marked.withColumn("fault", F.when(again, "d").otherwise(F.col("fault")))
        .repartition("conversation")
        .sortWithinPartitions("conversation", "turn", "role", "digest")
        .select("conversation", "turn", initial.alias("initial"), "fault")
    )
    kind = ordered.schema["conversation"].dataType.simpleString()
    counts = ", ".join(f"{name} long" for name in ("gaps", *FAULTS, "illegal", "cost"))
    return _mapped(ordered, _summary, f"conversation {kind}, {counts}, audit string")


def _mapped(ordered: DataFrame, convert, schema: str) -> DataFrame:
    """Turn each partition's rows, in order, into the rows that ``convert`` makes of them."""
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    @releasing
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches(convert(_rows(batches)), arrow)

    return ordered.mapInArrow(run, schema)


def _edited(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Apply each conversation's edits, whose letters come before its rows.

    Yields (conversation, place, role, text, edit) for every row that the repaired
    conversation has, and (conversation, None, ...) once for one that has none.
    """
    for conversation, group in itertools.groupby(rows, key=lambda row: row[0]):
        audit = next(group)[2]
        place, user = 0, True
        for edit in audit:
            role, text = next(group)[1:] if edit != "I" else (None, "")
            if edit == "D":
                continue
            if edit == "K" and role[0] == "s":
                yield conversation, place, role, text, edit
            else:
                yield conversation, place, role if edit == "K" else ROLE["u" if user else "a"], text, edit
                user = not user
            place += 1
        if not place:
            yield conversation, None, None, None, None


def _digests(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conversation, group in itertools.groupby(_edited(rows), key=lambda row: row[0]):
        digest = hashlib.sha256()
        for _, place, role, text, _ in group:
            if place is not None:
                digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
        yield conversation, digest.hexdigest()


def _with_plans(rows: DataFrame, plans: DataFrame, names: tuple[str, str, str, str]) -> DataFrame:
    """Each conversation's edits, followed by its rows in order, as one sorted stream per partition."""
    texts = _arranged(rows, *names).withColumn("first", F.lit(1))
    edits = plans.select("conversation", F.col("audit").alias("text"), F.lit("").alias("role"), F.lit(0).alias("first"))
    both = texts.unionByName(edits, allowMissingColumns=True).repartition("conversation")
    return both.sortWithinPartitions("conversation", "first", "turn", "role", "digest").select("conversation", "role", "text")


def repaired_rows(
    rows: DataFrame,
    plans: DataFrame,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """The rows of all repaired conversations: ``conversation``, ``place``, ``role``, ``text``, ``edit``.

    ``plans`` is what :func:`plan_repairs` returned for the same rows.  Inserted
    rows have an empty text; deleted ones are left out.  Texts pass through in
    order and are never gathered, however long a conversation is.
    """
    ordered = _with_plans(rows, plans, (conversation, turn, role, text))
    kind = ordered.schema["conversation"].dataType.simpleString()
    schema = f"conversation {kind}, place long, role string, text string, edit string"
    return _mapped(ordered, _edited, schema).where("place IS NOT NULL")


def repair_report(
    rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """:func:`plan_repairs` with the SHA-256 of each repaired conversation, written ``role:text`` a line."""
    plans = stored(plan_repairs(rows, conversation, turn, role, text), "conversation-plans")
    ordered = _with_plans(rows, plans, (conversation, turn, role, text))
    kind = ordered.schema["conversation"].dataType.simpleString()
    digests = _mapped(ordered, _digests, f"conversation {kind}, repaired_sha256 string")
    return plans.join(digests, plans["conversation"].eqNullSafe(digests["conversation"])).drop(digests["conversation"])
