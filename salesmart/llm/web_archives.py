"""WARC archives of web pages, and one ordered index over all their captures.

Each partition of pages becomes one archive of compressed records.  The payload
that several captures share is stored once, as a response; the others are revisit
records that refer to it.

Reading an archive gives a run of captures sorted by URL key, time and key.  The
runs are cut at common boundaries, and each range of keys merges its pieces with
a loser tree, so the captures of a URL follow each other in the order of time,
however many archives they come from.
"""

from __future__ import annotations

import base64
import datetime
import hashlib
import itertools
import re
import uuid
import zlib
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.columnar import releasing, text_slices
from salesmart.llm.groups import with_group
from salesmart.llm.shared import file_system, stored

PLACES_PER_ARCHIVE = 16
READ_BYTES = 1 << 20
ROWS_OUT = 5_000
RUN_ROWS = 500
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURE = pa.struct(
    [
        ("url_key", pa.string()),
        ("time", pa.string()),
        ("key", pa.int64()),
        ("url", pa.string()),
        ("record_type", pa.string()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("refers_to", pa.int64()),
        ("archive", pa.string()),
        ("offset", pa.int64()),
        ("length", pa.int64()),
    ]
)
PLACE = pa.struct([("url_key", pa.string()), ("time", pa.string()), ("has_key", pa.bool_()), ("key", pa.int64())])
RUN = pa.schema([("range", pa.int32()), ("file", pa.string()), ("first", pa.int32()), ("end", pa.int32())])
CAPTURE_SQL = (
    "url_key string, time string, key long, url string, record_type string, payload_bytes long, "
    "payload_digest string, refers_to long, archive string, offset long, length long"
)


def url_key(url: str | None) -> str:
    """A URL with its host reversed, so a site's pages sort together: ``org,example)/path``."""
    try:
        parts = urlsplit((url or "").strip())
        host = ",".join(reversed((parts.hostname or "").removeprefix("www.").split(".")))
    except ValueError:
        return url or ""
    return f"{host}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def _order(capture: dict) -> tuple:
    """Captures by URL key, time and key, null keys first."""
    key = capture["key"]
    return capture["url_key"], capture["time"], key is not None, key or 0


def _warc_time(seconds: int | None) -> str:
    return datetime.datetime.fromtimestamp(seconds or 0, datetime.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")


class LoserTree:
    """Merges sorted iterators: each step replays one path of matches from leaf to root."""

    def __init__(self, runs: Iterable[Iterator[dict]]):
        self.runs = [iter(run) for run in runs]
        self.heads = [next(run, None) for run in self.runs]
        self.ranks = [self._rank(i) for i in range(len(self.runs))]
        self.losers = [-1] * len(self.runs)
        for leaf in range(len(self.runs)):
            self._replay(leaf)

    def _rank(self, run: int) -> tuple:
        head = self.heads[run]
        return (True,) if head is None else (False, *_order(head), run)

    def _replay(self, winner: int) -> None:
        """Play upwards from a leaf; the first run to reach an empty match waits there."""
        at = (winner + len(self.runs)) // 2
        while at:
            other = self.losers[at]
            if other < 0:
                self.losers[at] = winner
                return
            if self.ranks[other] < self.ranks[winner]:
                self.losers[at], winner = winner, other
            at //= 2
        self.losers[0] = winner

    def __iter__(self) -> Iterator[dict]:
        while self.runs and self.heads[winner := self.losers[0]] is not None:
            yield self.heads[winner]
            self.heads[winner] = next(self.runs[winner], None)
            self.ranks[winner] = self._rank(winner)
            self._replay(winner)


def _record(row: dict) -> bytes:
    payload = (row["payload"] or "").encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    revisit = row["refers_to"] is not None
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{'' if row['key'] is None else row['key']}>",
        f"WARC-Date: {_warc_time(row['time'])}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
    ]
    if row["url"] is not None:
        plain = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", row["url"])
        head.append(f"WARC-Target-URI: {plain}")
    if revisit:
        head += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: <urn:page:{row['refers_to']}>"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (b"" if revisit else payload)
    head.append(f"Content-Length: {len(block)}")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _gzipped(record: bytes) -> bytes:
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    return packer.compress(record) + packer.flush()


def _headers(block: bytes) -> dict[str, str]:
    lines = block.decode().split("\r\n")[1:]
    return dict(line.split(": ", 1) for line in lines)


def _number(urn: str | None) -> int | None:
    number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def _capture(record: bytes, archive: str, offset: int, length: int) -> dict:
    head, block = record[:-4].split(b"\r\n\r\n", 1)
    http, payload = block.split(b"\r\n\r\n", 1)
    warc, size = _headers(head), int(_headers(http)["Content-Length"])
    digest = warc["WARC-Payload-Digest"].removeprefix("sha1:")
    if warc["WARC-Type"] == "response":
        found = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if (len(payload), found) != (size, digest):
            raise ValueError(f"damaged record at {offset} of {archive}")
    url = warc.get("WARC-Target-URI")
    return {
        "url_key": url_key(url),
        "time": warc["WARC-Date"],
        "key": _number(warc["WARC-Record-ID"]),
        "url": url,
        "record_type": warc["WARC-Type"],
        "payload_bytes": size,
        "payload_digest": digest,
        "refers_to": _number(warc.get("WARC-Refers-To")),
        "archive": archive,
        "offset": offset,
        "length": length,
    }


def read_archive(source, archive: str) -> Iterator[dict]:
    """The captures of one archive in file order, each checked against its digest."""
    offset, rest = 0, b""
    while rest or (rest := source.read(READ_BYTES)):
        unpacker, parts, taken = zlib.decompressobj(31), [], 0
        while not unpacker.eof:
            if not rest and not (rest := source.read(READ_BYTES)):
                raise ValueError(f"{archive} ends within a record")
            parts.append(unpacker.decompress(rest))
            taken += len(rest) - len(unpacker.unused_data)
            rest = unpacker.unused_data
        yield _capture(b"".join(parts), archive, offset, taken)
        offset += taken


def write_archives(
    pages: DataFrame,
    folder: str,
    key: str = "page_id",
    url: str = "url",
    payload: str = "html",
    captured: Column | None = None,
    least_bytes: int = 0,
) -> None:
    """Write one record per page to new archives under ``folder``, with a manifest of them.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the
    largest key holds the payload.  Null payloads count as empty, a null URL gives
    a record without one, and pages without a capture time are dated to this run.
    Pages with the holder's key hold the payload too, and so do all copies if
    none has a key.
    """
    time = F.unix_seconds(F.coalesce(F.current_timestamp() if captured is None else captured, F.current_timestamp()))
    content = F.coalesce(F.col(payload), F.lit("")).cast("binary")
    rows = pages.select(
        F.col(key).cast("long").alias("key"),
        F.col(url).alias("url"),
        time.alias("time"),
        F.col(payload).alias("payload"),
        F.when(F.octet_length(content) >= least_bytes, F.sha2(content, 256)).alias("content"),
    )
    shared = rows.where("content IS NOT NULL").groupBy("content")
    groups = shared.agg(F.max("key").alias("holder"), F.count(F.lit(1)).alias("group_size")).where("group_size > 1")
    linked = with_group(rows, stored(groups, "payload-groups"), "content").select(
        "key", "url", "time", "payload", F.when(~F.col("holder").eqNullSafe(F.col("key")), F.col("holder")).alias("refers_to")
    )
    files, root = file_system(folder)
    files.create_dir(root, recursive=True)

    @releasing
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = (b for b in batches if b.num_rows)
        first = next(batches, None)
        if first is None:
            return
        name = f"pages-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:8]}.warc.gz"
        places = []
        files, root = file_system(folder)
        with files.open_output_stream(f"{root}/{name}", compression=None) as sink:
            for batch in itertools.chain([first], batches):
                for part in text_slices(batch, "payload"):
                    for row in part.to_pylist():
                        sink.write(_gzipped(_record(row)))
                        places.append(_order(row | {"url_key": url_key(row["url"]), "time": _warc_time(row["time"])}))
        places.sort()
        some = [dict(zip(PLACE.names, p, strict=True)) for p in places[:: max(1, len(places) // PLACES_PER_ARCHIVE)]]
        columns = [pa.array([name]), pa.array([len(places)]), pa.array([some], pa.list_(PLACE))]
        yield pa.RecordBatch.from_arrays(columns, ["archive", "captures", "places"])

    place = "struct<url_key: string, time: string, has_key: boolean, key: long>"
    manifest = linked.mapInArrow(run, f"archive string, captures long, places array<{place}>")
    manifest.write.parquet(f"{folder}/manifest")


def _boundaries(manifest: DataFrame, ranges: int) -> list[tuple]:
    """Places in the order that cut all captures into about ``ranges`` ranges, from sorted samples."""
    samples = manifest.select(F.explode("places").alias("place"))
    step = max(1, samples.count() // ranges)
    ordered = samples.orderBy("place").rdd.zipWithIndex()
    return sorted({tuple(row[0]) for row, i in ordered.filter(lambda pair: pair[1] % step == 0).collect()})[1:]


def _stored_run(files: fs.FileSystem, path: str, first: int, end: int) -> Iterator[dict]:
    """The captures of a stored run in order, of which a few at a time are in memory."""
    for number in range(first, end):
        with files.open_input_file(path) as source:
            rows = pa.ipc.open_file(source).get_batch(number).to_pylist()
        yield from rows


def merged_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read all archives back: one row per capture, ordered by URL key, time and key.

    The partitions follow the order too.  Columns: those of ``CAPTURE``.  Each
    archive's captures are sorted into a file under ``folder``, and a range of the
    order is merged from the files' runs without holding them.
    """
    manifest = spark.read.parquet(f"{folder}/manifest")
    archives = max(1, manifest.count())
    cuts = _boundaries(manifest, archives)

    files, root = file_system(folder)
    files.create_dir(f"{root}/runs", recursive=True)

    @releasing
    def sorted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = file_system(folder)
        for archive in (a for batch in batches for a in batch.column("archive").to_pylist()):
            with files.open_input_stream(f"{root}/{archive}", compression=None) as source:
                captures = sorted(read_archive(source, archive), key=_order)
            name, written, runs = f"runs/{archive}-{uuid.uuid4().hex[:8]}.arrow", 0, []
            with files.open_output_stream(f"{root}/{name}", compression=None) as sink, pa.ipc.new_file(sink, pa.schema(list(CAPTURE))) as writer:
                for number, run in itertools.groupby(captures, lambda c: bisect_left(cuts, _order(c))):
                    first = written
                    while rows := list(itertools.islice(run, RUN_ROWS)):
                        writer.write_batch(pa.RecordBatch.from_struct_array(pa.array(rows, CAPTURE)))
                        written += 1
                    runs.append({"range": number, "file": name, "first": first, "end": written})
            if runs:
                yield pa.RecordBatch.from_pylist(runs, RUN)

    @releasing
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = file_system(folder)
        runs = [_stored_run(files, f"{root}/{r['file']}", r["first"], r["end"]) for batch in batches for r in batch.to_pylist()]
        captures = iter(LoserTree(runs))
        while rows := list(itertools.islice(captures, ROWS_OUT)):
            yield pa.RecordBatch.from_struct_array(pa.array(rows, CAPTURE))

    runs = manifest.select("archive").repartition(archives, "archive").mapInArrow(sorted_runs, "range int, file string, first int, end int")
    return runs.repartitionById(len(cuts) + 1, F.col("range")).mapInArrow(merge, CAPTURE_SQL)
