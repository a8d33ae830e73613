"""Mine hard negatives: vectors of another label that score just below an anchor's positives.

Candidates are stored along a Hilbert curve through their vector space, in Parquet
row groups of neighbouring vectors.  A zone map gives each group's least and greatest
value per dimension.  For an anchor, interval arithmetic turns these into bounds of the
scores that a group can hold, so a group is read only by those anchors whose windows it
can still meet.  The result is exact: a group left out cannot change it.

Scores are inner products of whole numbers, the components times ``SCALE`` rounded down.
"""

from __future__ import annotations

import heapq
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.columnar import releasing
from salesmart.llm.shared import file_system, new_folder

SCALE = 256
BLOCK_ROWS = 2048
# Anchors that search together, and windows that are compared with a block at once.
ANCHORS = 1024
WINDOWS = 512
# Blocks read first, so that most others can be judged against good matches.
FIRST_BLOCKS = 4
CURVE_BITS = 2
EXACT = 2.0**53
LEAST, MOST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


def whole_numbers(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of whole numbers in double precision; shorter ones end in zeros."""
    sizes = pc.list_value_length(vectors).to_numpy(zero_copy_only=False).astype(np.int64)
    found = np.zeros((len(vectors), width))
    found[np.arange(width) < sizes[:, None]] = np.floor(SCALE * vectors.flatten().to_numpy(zero_copy_only=False).astype(float))
    return found


def curve_places(points: np.ndarray, low: float, high: float) -> list[bytes]:
    """Each point's place on a Hilbert curve through the cube from ``low`` to ``high``, as sortable bytes.

    Follows Skilling's transform between axes and curve order (2004), for all
    points at once.
    """
    cells = (points - low) * (1 << CURVE_BITS) / max(high - low, 1)
    axes = np.clip(cells, 0, (1 << CURVE_BITS) - 1).astype(np.uint8).T.copy()
    for bit in range(CURVE_BITS - 1, 0, -1):
        below = np.uint8((1 << bit) - 1)
        for axis in axes:
            turned = (axis >> bit & 1).astype(bool)
            swapped = np.where(turned, 0, (axes[0] ^ axis) & below)
            axes[0] ^= np.where(turned, below, swapped)
            axis ^= swapped
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    flips = np.zeros(axes.shape[1], np.uint8)
    for bit in range(CURVE_BITS - 1, 0, -1):
        flips ^= np.where(axes[-1] >> bit & 1, np.uint8((1 << bit) - 1), np.uint8(0))
    axes ^= flips
    bits = np.concatenate([axes >> bit & 1 for bit in range(CURVE_BITS - 1, -1, -1)])
    return [row.tobytes() for row in np.packbits(bits.T, axis=1)]


def scores(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """All inner products, exact; those beyond 64 bits raise an OverflowError."""
    greatest = np.abs(anchors).max(initial=0) * np.abs(candidates).max(initial=0) * anchors.shape[1]
    if greatest < EXACT:
        return (anchors @ candidates.T).astype(np.int64)
    wide = [np.array([[int(v) for v in row] for row in m], object).reshape(m.shape) for m in (anchors, candidates)]
    return np.dot(wide[0], wide[1].T).astype(np.int64)


def _with_places(vectors: DataFrame, width: int, low: float, high: float) -> DataFrame:
    """Add ``place``, the bytes that order the vectors along the curve."""

    @releasing
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = curve_places(whole_numbers(batch.column("vector"), width), low, high) if batch.num_rows else []
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(places, pa.binary())], [*batch.schema.names, "place"])

    return vectors.mapInArrow(run, f"{_ddl(vectors)}, place binary")


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema)


def store_blocks(placed: DataFrame, width: int, folder: str) -> None:
    """Write candidates in curve order as Parquet row groups, and their zone maps beside them.

    A task that is run again writes a file of another name; the zone maps name the
    files that count.
    """
    files, root = file_system(folder)
    files.create_dir(f"{root}/blocks", recursive=True)

    @releasing
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = file_system(folder)
        name = f"part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:8]}.parquet"
        writer, zones = None, []
        for rows in _regrouped(batches, BLOCK_ROWS):
            numbers = whole_numbers(rows.column("vector").combine_chunks(), width)
            packed = pa.array([row.tobytes() for row in numbers], pa.binary())
            block = pa.table({"id": rows.column("id"), "label": rows.column("label"), "numbers": packed})
            if writer is None:
                sink = files.open_output_stream(f"{root}/blocks/{name}", compression=None)
                writer = pq.ParquetWriter(sink, block.schema, compression="zstd", use_dictionary=False, write_statistics=False)
            writer.write_table(block, row_group_size=BLOCK_ROWS)
            zones.append((name, len(zones), numbers.min(axis=0).tobytes(), numbers.max(axis=0).tobytes()))
        if writer is not None:
            writer.close()
            sink.close()
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*zones, strict=True)], ["file", "block", "low", "high"])

    ordered = placed.repartitionByRange("place", "id").sortWithinPartitions("place", "id")
    ordered.mapInArrow(run, "file string, block long, low binary, high binary").write.parquet(f"{folder}/zones")


def _regrouped(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """The same rows in tables of ``rows`` rows, the last one shorter."""
    waiting, count = [], 0
    for batch in batches:
        while batch.num_rows:
            some = batch.slice(0, rows - count)
            waiting.append(some)
            count += some.num_rows
            batch = batch.slice(some.num_rows)
            if count == rows:
                yield pa.Table.from_batches(waiting)
                waiting, count = [], 0
    if count:
        yield pa.Table.from_batches(waiting)


class Blocks:
    """Stored candidates that anchors search block by block."""

    def __init__(self, folder: str):
        self.files, self.root = file_system(folder)
        self.open = (None, None)

    def zones(self) -> Iterator[tuple[list[tuple[str, int]], np.ndarray, np.ndarray]]:
        """(names of blocks, their least values, their greatest values), some blocks at a time."""
        table = ds.dataset(f"{self.root}/zones", filesystem=self.files, format="parquet")
        for batch in table.to_batches(batch_size=1024):
            if batch.num_rows:
                names = list(zip(batch.column("file").to_pylist(), batch.column("block").to_pylist(), strict=True))
                yield names, _matrix(batch.column("low")), _matrix(batch.column("high"))

    def read(self, name: tuple[str, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, labels and vectors of one block."""
        file, block = name
        if self.open[0] != file:
            self.open = file, pq.ParquetFile(self.files.open_input_file(f"{self.root}/blocks/{file}"))
        rows = self.open[1].read_row_group(block)
        labels = rows.column("label").to_numpy()
        return rows.column("id").to_numpy(), labels, _matrix(rows.column("numbers").combine_chunks())


def _matrix(packed: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), float).reshape(len(packed), -1)


class Windows:
    """For each window of scores, the best candidates found so far.

    Window i belongs to the anchor in row ``owner[i]`` and takes scores from
    ``low[i]`` to ``high[i]`` of candidates with the anchor's label, or with any
    other one.
    """

    def __init__(self, anchors: tuple[np.ndarray, ...], owner, low, high, same_label: bool, count: int):
        self.ids, self.labels, self.numbers = anchors
        self.owner, self.high, self.same, self.count = owner, high, same_label, count
        self.enough = low.copy()
        self.found = np.empty((0, 3), np.int64)

    def _bounds(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and greatest score that each anchor can meet in each block, a little widened."""
        up, down = np.maximum(self.numbers, 0), np.minimum(self.numbers, 0)
        least, most = up @ low.T + down @ high.T, up @ high.T + down @ low.T
        slack = 1e-9 * (up @ np.abs(high).T - down @ np.abs(low).T + up @ np.abs(low).T - down @ np.abs(high).T)
        return least - slack, most + slack

    def search(self, blocks: Blocks) -> np.ndarray:
        """Rows (window, score, id), best first within each window."""
        promising = []
        for names, low, high in blocks.zones():
            least, most = self._bounds(low, high)
            for at, name in enumerate(names):
                met = (most[self.owner, at] >= self.enough) & (least[self.owner, at] <= self.high)
                if met.any():
                    promising.append((np.minimum(most[self.owner, at], self.high)[met].sum(), name))
            promising = heapq.nlargest(FIRST_BLOCKS, promising)
        first = {name for _, name in promising}
        for name in first:
            self._read(blocks, name, np.arange(len(self.owner)))
        for names, low, high in blocks.zones():
            least, most = self._bounds(low, high)
            for at, name in enumerate(names):
                met = (most[self.owner, at] >= self.enough) & (least[self.owner, at] <= self.high)
                if name not in first and met.any():
                    self._read(blocks, name, np.flatnonzero(met))
        return self.found

    def _read(self, blocks: Blocks, name: tuple[str, int], windows: np.ndarray) -> None:
        ids, labels, numbers = blocks.read(name)
        for some in np.split(windows, np.arange(WINDOWS, len(windows), WINDOWS)):
            rows, of = np.unique(self.owner[some], return_inverse=True)
            score = scores(self.numbers[rows], numbers)
            right = (labels == self.labels[rows][:, None]) == self.same
            right &= ids != self.ids[rows][:, None]
            score, right = score[of], right[of]
            right &= (score >= self.enough[some][:, None]) & (score <= self.high[some][:, None])
            full = np.flatnonzero(right.sum(axis=1) > self.count)
            if len(full):
                good = np.where(right[full], score[full], LEAST)
                right[full] &= score[full] >= np.partition(good, -self.count, axis=1)[:, -self.count, None]
            window, candidate = np.nonzero(right)
            if len(window):
                self._keep(np.column_stack([some[window], score[window, candidate], ids[candidate]]))

    def _keep(self, new: np.ndarray) -> None:
        every = np.concatenate([self.found, new])
        every = every[np.lexsort((every[:, 2], -every[:, 1], every[:, 0]))]
        self.found = every[_ranks(every[:, 0]) < self.count]
        last = np.flatnonzero(_ranks(self.found[:, 0]) == self.count - 1)
        self.enough[self.found[last, 0]] = self.found[last, 1]


def _ranks(groups: np.ndarray) -> np.ndarray:
    """0, 1, 2 ... within each run of equal values."""
    starts = np.flatnonzero(np.diff(groups, prepend=groups[:1] - 1))
    return np.arange(len(groups)) - np.repeat(starts, np.diff(starts, append=len(groups)))


def _mined(blocks: Blocks, anchors: tuple[np.ndarray, ...], positives: int, negatives: int, window: tuple[int, int]) -> np.ndarray:
    """Rows (anchor, positive, rank, negative, positive's score, negative's score)."""
    ids = anchors[0]
    every = np.arange(len(ids))
    good = Windows(anchors, every, np.full(len(ids), LEAST), np.full(len(ids), MOST), True, positives).search(blocks)
    low = np.array([max(LEAST, -(-window[0] * int(s) // 100)) for s in good[:, 1]], np.int64)
    high = np.array([min(MOST, window[1] * int(s) // 100) for s in good[:, 1]], np.int64)
    possible = low <= high
    good, low, high = good[possible], low[possible], high[possible]
    bad = Windows(anchors, good[:, 0], low, high, False, negatives).search(blocks)
    of = good[bad[:, 0]]
    return np.column_stack([ids[of[:, 0]], of[:, 2], _ranks(bad[:, 0]) + 1, bad[:, 2], of[:, 1], bad[:, 1]])


RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 10,
    window: tuple[int, int] = (30, 90),
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """For each anchor and each of its positives, the best negatives within a window of scores.

    ``anchors`` is a condition on the columns of ``vectors``.  An anchor's positives
    are its nearest rows of the same label; a negative has another label and scores
    between ``window`` hundredths of the positive's score.  Equal scores are ordered
    by key.  Fewer are returned where there are fewer.

    Rows without key, label or vector, and vectors that hold a null, NaN or infinite
    component, take no part.  Vectors are compared over the components that both
    have.  Rows with an anchor's own key are no candidates for it; otherwise each
    repeated row counts.  Other columns are ignored; without anchors the result is
    empty.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & finite
    columns = [F.col(key).cast("long").alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector")]
    rows = vectors.where(usable)
    extent = rows.agg(
        F.max(F.size(vector)).alias("width"), F.min(F.array_min(vector)).alias("low"), F.max(F.array_max(vector)).alias("high"), F.count_if(anchors).alias("anchors")
    ).first()
    spark = vectors.sparkSession
    if not extent.anchors:
        return spark.createDataFrame([], RESULT)
    width, folder = extent.width, new_folder(spark, "vector-blocks")
    reach = (SCALE * (extent.low or 0.0), SCALE * (extent.high or 0.0))
    store_blocks(_with_places(rows.select(*columns), width, *reach), width, folder)

    @releasing
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = Blocks(folder)
        for some in _regrouped(batches, ANCHORS):
            numbers = whole_numbers(some.column("vector").combine_chunks(), width)
            group = some.column("id").to_numpy(), some.column("label").to_numpy(), numbers
            found = _mined(blocks, group, positives, negatives, window).T
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            names = [part.split()[0] for part in RESULT.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(found, kinds, strict=True)], names)

    near = _with_places(rows.where(anchors).select(*columns), width, *reach)
    tasks = max(2 * spark.sparkContext.defaultParallelism, -(-extent.anchors // ANCHORS))
    ordered = near.repartitionByRange(tasks, "place", "id").sortWithinPartitions("place", "id")
    return ordered.mapInArrow(run, RESULT)
