"""Exact duplicates, found with compressed radix tries over whole texts.

Texts go to partitions by their length and a hash of their content.  A partition
inserts the full byte strings into a Patricia trie whose terminal nodes hold the
row that owns the text and the number of its copies.  Each input partition
does the same before the shuffle, so copies meet as one row per partition and a
text that fills a third of the table is no burden to any task.

A trie over its memory budget moves its largest subtree to a temporary file,
which also takes what is inserted there later, and works through it at the end.
"""

from __future__ import annotations

import pickle
import tempfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.columnar import releasing
from salesmart.llm.groups import with_group
from salesmart.llm.shared import stored

TRIE_BYTES = 96 << 20
NODE_BYTES = 350
ROWS_OUT = 2_000


class _Node:
    """A compressed edge: its label, what ends here, and what goes on below."""

    __slots__ = ("children", "copies", "file", "label", "owner")

    def __init__(self, label: bytes, owner=None, copies: int = 0):
        self.label, self.owner, self.copies = label, owner, copies
        self.children: dict[int, _Node] = {}
        self.file = None


def _shared_length(a: bytes, b: bytes) -> int:
    """Length of the common prefix, by halving."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class PatriciaTrie:
    """Maps byte strings to (owner, copies); the smallest or the largest owner wins."""

    def __init__(self, largest: bool = False, budget: int = TRIE_BYTES):
        self.largest, self.budget = largest, budget
        self.root, self.held = _Node(b""), 0

    def _add(self, node: _Node, owner, copies: int) -> None:
        if node.owner is None or (owner is not None and (owner > node.owner) == self.largest):
            node.owner = owner
        node.copies += copies

    def insert(self, text: bytes, owner, copies: int = 1) -> None:
        node, at = self.root, 0
        while True:
            if node.file is not None:
                pickle.dump((text[at:], owner, copies), node.file)
                return
            if at == len(text):
                self._add(node, owner, copies)
                return
            child = node.children.get(text[at])
            if child is None:
                node.children[text[at]] = _Node(text[at:], owner, copies)
                self.held += len(text) - at + NODE_BYTES
                break
            if not text.startswith(child.label, at):
                shared = _shared_length(child.label, text[at : at + len(child.label)])
                upper = _Node(child.label[:shared])
                child.label = child.label[shared:]
                upper.children[child.label[0]] = child
                node.children[text[at]] = child = upper
                self.held += NODE_BYTES
            node, at = child, at + len(child.label)
        if self.held > self.budget:
            self._spill()

    def _spill(self) -> None:
        """Move the largest subtree below the first fork to a file."""
        node = self.root
        while len(node.children) == 1:
            (node,) = node.children.values()
        open_children = [c for c in node.children.values() if c.file is None]
        if not open_children:
            return
        weight = {id(c): sum(len(n.label) + NODE_BYTES for n, _ in _walk(c)) for c in open_children}
        top = max(open_children, key=lambda c: weight[id(c)])
        file = tempfile.TemporaryFile()
        for text, owner, copies in self._below(top, b""):
            pickle.dump((text[len(top.label) :], owner, copies), file)
        top.children, top.owner, top.copies, top.file = {}, None, 0, file
        self.held -= weight[id(top)]

    def _below(self, top: _Node, prefix: bytes) -> Iterator[tuple[bytes, object, int]]:
        for node, above in _walk(top):
            text = prefix + above + node.label
            if node.copies:
                yield text, node.owner, node.copies
            if node.file is not None:
                part = PatriciaTrie(self.largest, self.budget)
                node.file.seek(0)
                while True:
                    try:
                        part.insert(*pickle.load(node.file))
                    except EOFError:
                        break
                node.file.close()
                yield from part._below(part.root, text)

    def items(self) -> Iterator[tuple[bytes, object, int]]:
        """Every text once, with its owner and number of copies; spilled parts are read once."""
        return self._below(self.root, b"")


def _walk(top: _Node) -> Iterator[tuple[_Node, bytes]]:
    """Every node of a subtree with the labels above it joined."""
    stack = [(top, b"")]
    while stack:
        node, above = stack.pop()
        yield node, above
        if node.children:
            stack.extend((child, above + node.label) for child in node.children.values())


def _merged(rows: DataFrame, largest: bool) -> DataFrame:
    """One row per distinct text of a partition: text, key and number of its owner, copies."""

    @releasing
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = PatriciaTrie(largest)
        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("text", "key", "row", "copies"))
            for text, key, row, copies in zip(*columns, strict=True):
                # Rows without a key come after all others, whichever end wins.
                trie.insert(text, ((key is None) != largest, key, row), copies)
        found = []
        for text, (_, key, row), copies in trie.items():
            found.append((text, key, row, copies))
            if len(found) == ROWS_OUT:
                yield pa.RecordBatch.from_arrays(_columns(found), schema=schema)
                found = []
        yield pa.RecordBatch.from_arrays(_columns(found), schema=schema)

    def _columns(found: list[tuple]) -> list[pa.Array]:
        columns = zip(*found, strict=True) if found else ((),) * 4
        return [pa.array(v, f.type) for v, f in zip(columns, schema, strict=True)]

    kind = "string" if rows.schema["key"].dataType.typeName() == "string" else "long"
    key = pa.string() if kind == "string" else pa.int64()
    schema = pa.schema([("text", pa.binary()), ("key", key), ("row", pa.int64()), ("copies", pa.int64())])
    return rows.mapInArrow(run, f"text binary, key {kind}, row long, copies long")


def mark_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text", largest: bool = False) -> DataFrame:
    """All rows and columns of ``documents`` with their group of equal texts.

    Adds ``text_sha256``, ``keep_id`` (the group's smallest key, or its largest),
    ``group_size`` and ``kept``, replacing columns of these names.  Null counts
    as empty text.  Null keys never own a group that has other keys.  Exactly one
    row of each text is kept, also where rows repeat a key or have none.
    """
    added = ("text_sha256", "keep_id", "group_size", "kept")
    whole = F.coalesce(F.col(text), F.lit("")).cast("binary")
    rows = documents.select(*[c for c in documents.columns if c not in added], F.sha2(whole, 256).alias("text_sha256"))
    # Stored, so that a row has the same number each time it is read.
    rows = stored(rows.withColumn("_row", F.monotonically_increasing_id()), "numbered-rows")
    texts = rows.select(whole.alias("text"), F.col(key).alias("key"), F.col("_row").alias("row"), F.lit(1).cast("long").alias("copies"))
    dealt = _merged(texts, largest).repartition(F.octet_length("text"), F.xxhash64("text"))
    groups = _merged(dealt, largest).where("copies > 1").select(
        F.sha2("text", 256).alias("text_sha256"), F.col("key").alias("keep_id"), F.col("row").alias("_keep"), F.col("copies").alias("group_size")
    )
    alone = F.col("group_size").isNull()
    return (
        with_group(rows, stored(groups, "duplicate-groups"), "text_sha256")
        .withColumn("keep_id", F.when(alone, F.col(key)).otherwise(F.col("keep_id")))
        .withColumn("kept", alone | (F.col("_keep") == F.col("_row")))
        .withColumn("group_size", F.coalesce("group_size", F.lit(1).cast("long")))
        .select(*[c for c in documents.columns if c not in added], *added)
    )
