"""Token ids as binary files from which single documents can be read.

Every document is one zstandard frame of little-endian unsigned 32-bit ids, with
the frame's own checksum.  After the documents come a frame with their keys as a
JSON list and, in the skippable frame of the public seekable format, a table of
all frames: compressed size, size and the low half of the content's xxHash64.
A reader fetches that table and decompresses only the frames it needs; any
zstandard tool can decompress the whole file.

The files follow the order of the document keys.  A folder's manifest names
them with the number of ids before each.
"""

from __future__ import annotations

import functools
import itertools
import json
import os
import struct
import sys
import uuid
from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salesmart.llm.columnar import IdTable, filled, flat_lists, releasing, row_sums, text_slices
from salesmart.llm.shared import file_system

SKIPPABLE_FRAME = 0x184D2A5E
SEEKABLE_END = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
ENTRY = struct.Struct("<III")
FOOTER = struct.Struct("<IBI")
READ_IDS = 4 << 20


class TextTokenizer:
    """A tokenizer of the ``tokenizers`` library that encodes each distinct word once.

    This needs a tokenizer that drops white space and cuts between a letter and
    a symbol, which a probe tells; with any other, whole texts are encoded.
    """

    PROBE = "Ab, cd! ef"
    PROBE_WORDS = ("Ab", ",", "cd", "!", "ef")
    SYMBOLS_AFTER_WORD = r"(\pL)([.,!?;:]+)(\s|$)"
    # White space to Arrow, but not to tokenizers, which give these characters ids.
    SEPARATORS = r"[\x1C-\x1F]"

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.words = IdTable(self._encode_words)
        apart = [i for word in self.PROBE_WORDS for i in self._whole([word])[0]]
        self.by_word = self._whole([self.PROBE])[0] == apart
        self.only_whole = self.SEPARATORS + self._marked_letters()

    def _marked_letters(self) -> str:
        """A pattern for symbols after letters that normalising turns into a letter and a mark.

        The mark belongs with the symbols, so that no cut is right between them.
        """
        normalizer = self.tokenizer.normalizer
        letters = filter(str.isalpha, map(chr, range(sys.maxunicode + 1))) if normalizer else ()
        marked = [c for c in letters if not normalizer.normalize_str(c)[-1:].isalpha()]
        return f"|[{''.join(marked)}][.,!?;:]" if marked else ""

    def _whole(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = self._whole(words)
        size = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter(itertools.chain.from_iterable(ids), np.int32, int(size.sum())), size

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(flat ids, ids per text); null counts as empty."""
        texts = filled(texts)
        if not self.by_word:
            return self._encode_words(texts.to_pylist())
        whole = pc.match_substring_regex(texts, self.only_whole)
        if pc.any(whole).as_py():
            flat, size = self._by_word(pc.if_else(whole, "", texts))
            whole_flat, whole_size = self._encode_words(texts.filter(whole).to_pylist())
            rows = np.flatnonzero(whole.to_numpy(zero_copy_only=False))
            flat = np.insert(flat, np.repeat(np.cumsum(size)[rows], whole_size), whole_flat)
            size[rows] = whole_size
            return flat, size
        return self._by_word(texts)

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        spaced = pc.replace_substring_regex(texts, self.SYMBOLS_AFTER_WORD, r"\1 \2\3")
        words, per_text = flat_lists(pc.utf8_split_whitespace(spaced))
        flat, size = self.words.ids(words)
        return flat, row_sums(size, per_text)


@functools.lru_cache(maxsize=2)
def _tokenizer(definition: str) -> TextTokenizer:
    return TextTokenizer(definition)


class FrameWriter:
    """Writes documents to one file, frame by frame."""

    def __init__(self, sink):
        self.sink, self.table, self.keys, self.ids = sink, [], [], 0
        self.compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)

    def _frame(self, content: bytes) -> None:
        frame = self.compressor.compress(content)
        self.table.append((len(frame), len(content), xxhash.xxh64_intdigest(content) & 0xFFFFFFFF))
        self.sink.write(frame)

    def add(self, key, ids: np.ndarray) -> None:
        self._frame(ids.astype("<u4").tobytes())
        self.keys.append(key)
        self.ids += len(ids)

    def finish(self) -> None:
        self._frame(json.dumps(self.keys).encode())
        entries = b"".join(ENTRY.pack(*entry) for entry in self.table)
        self.sink.write(struct.pack("<II", SKIPPABLE_FRAME, len(entries) + FOOTER.size) + entries)
        self.sink.write(FOOTER.pack(len(self.table), HAS_CHECKSUMS, SEEKABLE_END))


class FrameReader:
    """Reads single documents from a file that :class:`FrameWriter` wrote."""

    def __init__(self, source):
        self.source = source
        end = source.size()
        source.seek(end - FOOTER.size)
        frames, _, magic = FOOTER.unpack(source.read(FOOTER.size))
        if magic != SEEKABLE_END:
            raise ValueError("the file does not end in a seek table")
        source.seek(end - FOOTER.size - frames * ENTRY.size)
        table = np.frombuffer(source.read(frames * ENTRY.size), "<u4").reshape(-1, 3).astype(np.int64)
        self.packed, self.size, self.checksum = table.T
        self.at = np.cumsum(self.packed) - self.packed
        self.decompressor = zstandard.ZstdDecompressor()
        self.keys = json.loads(self._frame(frames - 1))

    def _frame(self, number: int) -> bytes:
        self.source.seek(int(self.at[number]))
        content = self.decompressor.decompress(self.source.read(int(self.packed[number])))
        if xxhash.xxh64_intdigest(content) & 0xFFFFFFFF != self.checksum[number]:
            raise ValueError(f"frame {number} does not match its checksum")
        return content

    def ids(self, number: int) -> bytes:
        """The ids of one document, as little-endian unsigned 32-bit integers."""
        return self._frame(number)

    def before(self) -> np.ndarray:
        """How many ids of this file stand before each document."""
        return (np.cumsum(self.size[:-1]) - self.size[:-1]) // 4


def write_token_files(
    documents: DataFrame,
    tokenizer_path: str,
    folder: str,
    end_id: int | None = None,
    key: str = "doc_id",
    text: str = "text",
) -> None:
    """Encode every whole text and write the ids to new files under ``folder``, in key order.

    ``end_id`` is appended to each document.  Null texts count as empty; rows
    with a null key come first; rows with equal keys follow each other in the
    order of their texts.  An empty table gives a manifest without files.
    Adaptive execution sizes the files.  A task that is run again writes a file
    of another name, and the manifest names one per part.
    """
    spark = documents.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(file.read())
    ending = np.array([] if end_id is None else [end_id], np.int32)
    files, root = file_system(folder)
    files.create_dir(root, recursive=True)

    @releasing
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = (b for b in batches if b.num_rows)
        first = next(batches, None)
        if first is None:
            return
        part = TaskContext.get().partitionId()
        name = f"part-{part:06d}-{uuid.uuid4().hex[:8]}.zst"
        tokenizer = _tokenizer(shared.value)
        files, root = file_system(folder)
        with files.open_output_stream(f"{root}/{name}", compression=None) as sink:
            writer = FrameWriter(sink)
            for batch in itertools.chain([first], batches):
                for piece in text_slices(batch, "text"):
                    flat, size = tokenizer.encode(piece.column("text"))
                    ends = np.cumsum(size)
                    for k, end, n in zip(piece.column("key").to_pylist(), ends, size, strict=True):
                        writer.add(k, np.concatenate([flat[end - n : end], ending]))
            writer.finish()
        row = {"part": [part], "file": [name], "documents": [len(writer.keys)], "ids": [writer.ids]}
        yield pa.RecordBatch.from_pydict(row, pa.schema(MANIFEST))

    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    ordered = rows.repartitionByRange("key").sortWithinPartitions("key", "text")
    manifest = ordered.mapInArrow(run, "part long, file string, documents long, ids long")
    manifest.write.parquet(f"{folder}/manifest")


MANIFEST = [("part", pa.int64()), ("file", pa.string()), ("documents", pa.int64()), ("ids", pa.int64())]


def read_token_files(
    spark: SparkSession, folder: str, keys: Collection | None = None, key: str = "doc_id"
) -> DataFrame:
    """Documents of a folder of token files: ``key``, ``start``, ``ids``.

    ``start`` counts the ids of all documents before this one, ``ids`` holds its
    own as little-endian unsigned 32-bit integers.  With ``keys`` given, only
    those documents are decompressed.  The manifest has one row per file, which
    the driver reads to number the ids across files.
    """
    parts = spark.read.parquet(f"{folder}/manifest").orderBy("part").collect()
    starts = itertools.accumulate((p.ids for p in parts), initial=0)
    table = [(p.file, start) for p, start in zip(parts, starts, strict=False)]
    wanted = None if keys is None else frozenset(keys)

    @releasing
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = file_system(folder)
        for row in (row for batch in batches for row in batch.to_pylist()):
            with files.open_input_file(f"{root}/{row['file']}") as source:
                reader = FrameReader(source)
                chosen = [i for i, k in enumerate(reader.keys) if wanted is None or k in wanted]
                start = row["start"] + reader.before()
                cuts = np.searchsorted(np.cumsum(reader.size[chosen]), np.arange(0, reader.size[chosen].sum(), 4 * READ_IDS))
                for some in np.split(np.array(chosen, np.int64), np.unique(cuts)[1:]):
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([reader.keys[i] for i in some], pa.int64()),
                            pa.array(start[some], pa.int64()),
                            pa.array([reader.ids(i) for i in some], pa.binary()),
                        ],
                        ["key", "start", "ids"],
                    )

    listed = spark.createDataFrame(table, "file string, start long")
    spread = listed.repartition(max(1, len(table)), "file")
    return spread.mapInArrow(run, "key long, start long, ids binary").withColumnRenamed("key", key)
