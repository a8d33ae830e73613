"""Byte-level BPE: encode texts to token ids and decode ids back to bytes.

Spark deals the documents out; within a partition DuckDB does the merging.  A
recursive query starts from one row per byte of each distinct piece of text,
joins neighbouring tokens with the table of merges and contracts, in every
piece, the leftmost pair of lowest rank, until no pair merges.  Decoding joins
token rows with the vocabulary and concatenates their bytes in order.

The rank file lists base64 tokens with their ranks, the rank being the id.  It
has a fixed size and travels to the executors as a broadcast variable.
"""

from __future__ import annotations

import base64
import functools
import itertools
from collections.abc import Iterator

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.columnar import IdTable, filled, flat_lists, ragged_take, releasing, row_sums, text_slices

# How the vocabulary's texts are cut before merging: contractions, words,
# numbers and symbols with one space before them, and white space.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# No match of the pattern runs from other characters on into white space, nor
# from a letter on into a symbol other than an apostrophe.  A mark at each such
# place makes units that can be cut on their own.
UNIT_ENDS = (r"([^\pZ\t-\r\x{85}])([\pZ\t-\r\x{85}])", r"(\pL)([^\pL\pN\pZ\x00-\x20'\x{85}])")
MARK = "\x01"

LONG_PIECE = 64
# Long pieces merge together up to this size, since every step writes them anew.
LONG_BYTES = 32 << 10
PIECES_PER_QUERY = 25_000
TEXT_AT_ONCE = 2 << 20
UNITS_KEPT = 150_000
DOCUMENTS_AT_ONCE = 256

MERGE_LEFTMOST = """
WITH RECURSIVE state(step, piece, pos, next, token) AS (
    SELECT 0, piece, pos, next, token FROM start
    UNION ALL
    (WITH pair AS (
        SELECT a.piece, b.pos AS gone, b.next, (m.merged::BIGINT << 32) | a.pos AS choice
        FROM state a
        JOIN state b ON a.next = b.pos
        JOIN merges m ON m.pair = (a.token::BIGINT << 32) | b.token
    ), best AS (
        SELECT piece, min(choice) >> 32 AS merged, min(choice) & 4294967295 AS pos,
               arg_min(gone, choice) AS gone, arg_min(next, choice) AS next
        FROM pair GROUP BY piece
    )
    SELECT s.step + 1, s.piece, s.pos,
           CASE WHEN s.pos = b.pos THEN b.next ELSE s.next END,
           CASE WHEN s.pos = b.pos THEN b.merged::INTEGER ELSE s.token END
    FROM state s JOIN best b USING (piece)
    WHERE s.pos <> b.gone)
)
SELECT piece, pos, token
FROM state JOIN (SELECT piece, max(step) AS step FROM state GROUP BY piece) USING (piece, step)
ORDER BY pos
"""

# The same rule for long pieces: one step contracts every occurrence of a
# piece's lowest-ranked pair, from the left, so the steps do not grow with the
# length.  In a run of overlapping occurrences every second one contracts.
MERGE_EVERYWHERE = """
WITH RECURSIVE state(step, piece, pos, next, token) AS (
    SELECT 0, piece, pos, next, token FROM start
    UNION ALL
    (WITH pair AS (
        SELECT a.piece, a.pos, b.pos AS gone, b.next, m.merged
        FROM state a
        JOIN state b ON a.next = b.pos
        JOIN merges m ON m.pair = (a.token::BIGINT << 32) | b.token
    ), least AS (
        SELECT piece, min(merged) AS merged FROM pair GROUP BY piece
    ), found AS (
        SELECT pair.*, coalesce(pos = lag(gone) OVER (ORDER BY pos), false) AS touching
        FROM pair JOIN least USING (piece, merged)
    ), runs AS (
        SELECT *, count(*) FILTER (NOT touching) OVER (ORDER BY pos) AS run FROM found
    ), chosen AS (
        SELECT * FROM runs QUALIFY row_number() OVER (PARTITION BY run ORDER BY pos) % 2 = 1
    )
    SELECT s.step + 1, s.piece, s.pos, coalesce(c.next, s.next), coalesce(c.merged, s.token)
    FROM state s
    JOIN least USING (piece)
    LEFT JOIN chosen c ON c.pos = s.pos
    WHERE s.pos NOT IN (SELECT gone FROM chosen))
)
SELECT piece, pos, token
FROM state JOIN (SELECT piece, max(step) AS step FROM state GROUP BY piece) USING (piece, step)
ORDER BY pos
"""

# Bytes travel as the characters of the same numbers, since text can be
# aggregated in order and half a character is not valid text by itself.
DECODE = """
SELECT doc, string_agg(bytes, '' ORDER BY pos) AS text
FROM tokens JOIN vocabulary USING (token)
GROUP BY doc ORDER BY doc
"""


class BytePairs:
    """One vocabulary, loaded into an in-memory DuckDB of a Python worker."""

    def __init__(self, ranks: bytes):
        pairs = (line.split() for line in ranks.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.single = np.array([self.ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        self.pattern = regex.compile(SPLIT_PATTERN)
        self.units = IdTable(self._encode_units, limit=UNITS_KEPT)
        self._connect()

    def _connect(self) -> None:
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "200MB"})
        self.tables: set[str] = set()

    def _table(self, name: str, **columns) -> None:
        self.db.register("given", pa.table(columns))
        self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
        self.db.unregister("given")
        self.tables.add(name)

    @functools.cached_property
    def merges(self) -> np.ndarray:
        """Every way to put a token together from two others: both parts in one number, and the whole."""
        known = self.ranks
        return np.array(
            [
                (known[t[:i]] << 32 | known[t[i:]], rank)
                for t, rank in known.items()
                for i in range(1, len(t))
                if t[:i] in known and t[i:] in known
            ],
            dtype=np.int64,
        ).reshape(-1, 2)

    def _load_merges(self) -> None:
        if "merges" not in self.tables:
            self._table("merges", pair=self.merges[:, 0], merged=self.merges[:, 1].astype(np.int32))

    def _load_vocabulary(self) -> None:
        if "vocabulary" not in self.tables:
            characters = [t.decode("latin-1") for t in self.ranks]
            self._table("vocabulary", token=list(self.ranks.values()), bytes=characters)

    def _merge(self, pieces: list[bytes], query: str) -> tuple[np.ndarray, np.ndarray]:
        """Contract the pieces; returns (piece number of each token, tokens) in order."""
        self._load_merges()
        size = np.array([len(p) for p in pieces])
        pos = np.arange(size.sum())
        following = pos + 1
        following[np.cumsum(size) - 1] = -1
        start = pa.table(
            {
                "piece": np.repeat(np.arange(len(pieces), dtype=np.int32), size),
                "pos": pos,
                "next": following,
                "token": self.single[np.frombuffer(b"".join(pieces), np.uint8)],
            }
        )
        self.db.register("start", start)
        out = self.db.sql(query).to_arrow_table()
        self.db.unregister("start")
        return out.column("piece").to_numpy(), out.column("token").to_numpy()

    def _encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """(flat ids, ids per piece); a piece that is itself a token is that token."""
        whole = np.fromiter((self.ranks.get(p, -1) for p in pieces), np.int32, len(pieces))
        length = np.fromiter(map(len, pieces), np.int64, len(pieces))
        short = np.flatnonzero((whole < 0) & (length <= LONG_PIECE))
        blocks = [(short[i : i + PIECES_PER_QUERY], MERGE_LEFTMOST) for i in range(0, len(short), PIECES_PER_QUERY)]
        long = np.flatnonzero((whole < 0) & (length > LONG_PIECE))
        together = np.cumsum(length[long]) // LONG_BYTES
        blocks += [(long[together == part], MERGE_EVERYWHERE) for part in np.unique(together)]
        order, flat, sizes = [np.flatnonzero(whole >= 0)], [whole[whole >= 0]], [np.ones((whole >= 0).sum(), np.int64)]
        for rows, query in blocks:
            piece, token = self._merge([pieces[i] for i in rows], query)
            order.append(rows)
            flat.append(token)
            sizes.append(np.bincount(piece, minlength=len(rows)))
        place = np.argsort(np.concatenate(order))
        size = np.concatenate(sizes)
        start = np.cumsum(size) - size
        return ragged_take(np.concatenate(flat), start[place], size[place]), size[place]

    def _encode_units(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        cut = [self.pattern.findall(u) for u in units]
        coded = pa.array(itertools.chain.from_iterable(cut), pa.large_string()).dictionary_encode()
        flat, size = self._encode_pieces([p.encode() for p in coded.dictionary.to_pylist()])
        pieces = coded.indices.to_numpy()
        ids = ragged_take(flat, (np.cumsum(size) - size)[pieces], size[pieces])
        return ids, row_sums(size[pieces], np.fromiter(map(len, cut), np.int64, len(cut)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(flat ids, ids per text); null counts as empty."""
        texts = filled(texts)
        if pc.any(pc.match_substring(texts, MARK)).as_py():
            units = pa.array([_units(t) for t in texts.to_pylist()], pa.large_list(pa.large_string()))
        else:
            for place in UNIT_ENDS:
                texts = pc.replace_substring_regex(texts, place, rf"\1{MARK}\2")
            units = pc.split_pattern(texts, MARK)
        strings, per_text = flat_lists(units)
        flat, size = self.units.ids(strings)
        return flat, row_sums(size, per_text)

    def decode(self, flat: np.ndarray, size: np.ndarray) -> list[bytes]:
        """The bytes of each run of ``size`` ids."""
        self._load_vocabulary()
        rows = {"doc": np.repeat(np.arange(len(size)), size), "pos": np.arange(len(flat)), "token": flat}
        self.db.register("tokens", pa.table(rows))
        out = self.db.sql(DECODE).to_arrow_table()
        self.db.unregister("tokens")
        texts = [b""] * len(size)
        for doc, text in zip(out.column("doc").to_pylist(), out.column("text").to_pylist(), strict=True):
            texts[doc] = text.encode("latin-1")
        return texts

    def decode_all(self, flat: np.ndarray, size: np.ndarray) -> list[bytes]:
        """Like ``decode``, for any number of texts."""
        if len(flat) and not 0 <= flat.min() <= flat.max() < len(self.ranks):
            raise ValueError("a token id is not in the vocabulary")
        found, start = [], 0
        for first in range(0, len(size), DOCUMENTS_AT_ONCE):
            part = size[first : first + DOCUMENTS_AT_ONCE]
            found += self.decode(flat[start : start + part.sum()], part)
            start += part.sum()
        return found

    def rest(self) -> None:
        """Give memory back at the end of a task; the worker may do other work next."""
        self.units.clear()
        self.db.close()
        self._connect()


def _units(text: str) -> list[str]:
    """White space with what follows it, for texts that hold the mark themselves."""
    return regex.findall(r"[\p{Z}\t-\r\x85]*[^\p{Z}\t-\r\x85]+|[\p{Z}\t-\r\x85]+", text)


@functools.lru_cache(maxsize=2)
def _loaded(ranks: bytes) -> BytePairs:
    return BytePairs(ranks)


def _shared(documents: DataFrame, ranks_path: str):
    with open(ranks_path, "rb") as file:
        return documents.sparkSession.sparkContext.broadcast(file.read())


def encode(
    documents: DataFrame,
    ranks_path: str,
    key: str = "doc_id",
    text: str = "text",
    decoded: str | None = None,
    at_once: int = TEXT_AT_ONCE,
) -> DataFrame:
    """Token ids of every whole text: columns ``key`` and ``tokens`` (array of int).

    With ``decoded``, a column of that name holds the bytes that the ids decode to,
    from the same Python workers, so that a copy of the vocabulary serves both.
    ``at_once`` is how many bytes of text a worker encodes together: fewer take less
    memory and a little more time.
    Null and empty texts have no tokens; repeated rows each give a row; further
    columns of ``documents`` are not read.  An empty table gives an empty table.
    """
    shared = _shared(documents, ranks_path)
    names = ["key", "tokens"] + (["decoded"] if decoded else [])

    @releasing
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _loaded(shared.value)
        for batch in batches:
            for part in text_slices(batch, "text", at_once):
                flat, size = pairs.encode(part.column("text"))
                offsets = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
                columns = [part.column("key"), pa.ListArray.from_arrays(offsets, pa.array(flat, pa.int32()))]
                if decoded:
                    columns.append(pa.array(pairs.decode_all(flat, size), pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, names)
        pairs.rest()

    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    schema = f"key {kind}, tokens array<int>" + (", decoded binary" if decoded else "")
    return rows.mapInArrow(run, schema).toDF(key, "tokens", *([decoded] if decoded else []))


def decode(encoded: DataFrame, ranks_path: str, tokens: str = "tokens", output: str = "bytes") -> DataFrame:
    """Add the bytes that each row's token ids stand for; a null list gives no bytes.

    The bytes of an encoded text are the text in UTF-8.  An id outside the
    vocabulary is an error.  A column already named ``output`` is replaced.
    """
    shared = _shared(encoded, ranks_path)

    @releasing
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _loaded(shared.value)
        for batch in batches:
            ids, size = flat_lists(pc.fill_null(batch.column(tokens), []))
            found = pairs.decode_all(ids.to_numpy(zero_copy_only=False), size)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(found, pa.binary())], [*batch.schema.names, output]
            )
        pairs.rest()

    rows = encoded.select(*[c for c in encoded.columns if c != output])
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(run, f"{fields}, `{output}` binary")
