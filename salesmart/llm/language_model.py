"""Score documents by masked pseudo-likelihood with a bidirectional window network.

Tokens are the subwords of a given tokenizer.  The network sees the two tokens
before and the two after a place and gives every token of the vocabulary a
probability there.  It ends in a tree over the vocabulary in which frequent
tokens sit near the root: a token's probability is the product of the turns that
lead to it, so all tokens' probabilities sum to one without visiting them all.

Token counts come from all documents.  Training is spread over the corpus: each
task trains in numpy on places from all of its texts, and the weights are averaged
by how often each was used, so what the network learns from grows with the corpus.
"""

from __future__ import annotations

import copy
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.columnar import ragged_take, releasing, text_slices
from salesmart.llm.shared import stored
from salesmart.llm.token_files import TextTokenizer

OFFSETS = (-2, -1, 1, 2)
SLICE_BYTES = 2 << 20
IDS_BYTES = 1 << 20
PLACES_AT_ONCE = 1 << 14
PARTS = 32
PACKED = pa.schema([("part", pa.int32()), ("rows", pa.binary()), ("used", pa.binary()), ("state", pa.binary())])


class WindowNetwork:
    """A network over a vocabulary of which each token's count is known.

    ``weights`` holds one row per neighbouring place and token, then one per turn
    of the tree.  With all turn rows at zero, tokens are as probable as their counts say.
    """

    def __init__(self, counts: np.ndarray, width: int = 16, seed: int = 0):
        self.edge = len(counts)  # stands for what lies beyond a text's ends
        self.first_turn = len(OFFSETS) * (self.edge + 1)
        self._plant(counts)
        random = np.random.default_rng(seed)
        self.state = np.zeros((self.first_turn + self.edge - 1, width + 1), np.float32)
        self.weights[: self.first_turn] = random.normal(0, 0.3, (self.first_turn, width))
        self.slope_squares[:] = 1e-6
        self.used = np.zeros(len(self.state), np.int64)

    @property
    def weights(self) -> np.ndarray:
        return self.state[:, :-1]

    @property
    def slope_squares(self) -> np.ndarray:
        return self.state[:, -1]

    def copy(self) -> WindowNetwork:
        """A network that trains on its own and has not used any row yet."""
        other = copy.copy(self)
        other.state, other.used = self.state.copy(), np.zeros_like(self.used)
        return other

    def _plant(self, counts: np.ndarray) -> None:
        """Join the two rarest parts until one tree is left, and note the way to each token."""
        size = len(counts)
        heap = [(count, token) for token, count in enumerate((counts + 1.0).tolist())]
        heapq.heapify(heap)
        parent, side = np.zeros(2 * size - 1, np.int64), np.zeros(2 * size - 1, np.float32)
        self.usual = np.zeros(size - 1, np.float32)
        for turn in range(size - 1):
            (rare, left), (frequent, right) = heapq.heappop(heap), heapq.heappop(heap)
            parent[[left, right]] = size + turn
            side[[left, right]] = -1, 1
            self.usual[turn] = np.log(frequent / rare)
            heapq.heappush(heap, (rare + frequent, size + turn))
        tokens, places, steps = np.arange(size), np.arange(size), []
        while len(tokens):
            steps.append((tokens, parent[places] - size, side[places]))
            inside = parent[places] != 2 * size - 2
            tokens, places = tokens[inside], parent[places][inside]
        token, turn, direction = map(np.concatenate, zip(*steps, strict=True))
        order = np.argsort(token, kind="stable")
        self.turns, self.directions = turn[order].astype(np.int32), direction[order]
        self.path_size = np.bincount(token, minlength=size)
        self.path_start = np.cumsum(self.path_size) - self.path_size

    def windows(self, ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The four neighbours of every token of consecutive texts of the given sizes."""
        place = np.arange(len(ids)) + 2 * np.repeat(np.arange(1, len(sizes) + 1), sizes)
        padded = np.full(len(ids) + 2 * len(sizes) + 2, self.edge, np.int32)
        padded[place] = ids
        return np.stack([padded[place + offset] for offset in OFFSETS], axis=1)

    def _forward(self, windows: np.ndarray, tokens: np.ndarray) -> tuple:
        inputs = windows + np.arange(len(OFFSETS)) * (self.edge + 1)
        hidden = np.tanh(sum(self.weights[inputs[:, k]] for k in range(len(OFFSETS))))
        size = self.path_size[tokens]
        start = self.path_start[tokens]
        turns, directions = ragged_take(self.turns, start, size), ragged_take(self.directions, start, size)
        each = np.repeat(hidden, size, axis=0)
        rows = self.weights[self.first_turn + turns]
        odds = directions * (np.einsum("ij,ij->i", each, rows) + self.usual[turns])
        return inputs, hidden, np.cumsum(size) - size, turns, directions, each, rows, odds

    def log_probabilities(self, windows: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """The log-probability of each token given its window."""
        found = [np.zeros(0)]
        for first in range(0, len(tokens), PLACES_AT_ONCE):
            some = slice(first, first + PLACES_AT_ONCE)
            _, _, starts, *_, odds = self._forward(windows[some], tokens[some])
            chances = np.minimum(odds, 0) - np.log1p(np.exp(-np.abs(odds)))
            found.append(np.add.reduceat(chances.astype(np.float64), starts))
        return np.concatenate(found)

    def train(self, windows: np.ndarray, tokens: np.ndarray, batch: int = 2_048, rate: float = 0.1) -> None:
        """One step down the slope for each batch of places."""
        for first in range(0, len(tokens), batch):
            some = slice(first, first + batch)
            inputs, hidden, starts, turns, directions, each, rows, odds = self._forward(windows[some], tokens[some])
            error = (-directions / (1 + np.exp(np.minimum(odds, 60))))[:, None]
            inner = np.add.reduceat(error * rows, starts, axis=0) * (1 - hidden**2)
            self._move(self.first_turn + turns, error * each, rate)
            self._move(inputs.T.ravel(), np.tile(inner, (len(OFFSETS), 1)), rate)

    def _move(self, rows: np.ndarray, slopes: np.ndarray, rate: float) -> None:
        order = np.argsort(rows, kind="stable")
        rows = rows[order]
        starts = np.flatnonzero(np.diff(rows, prepend=-1))
        total, rows_once = np.add.reduceat(slopes[order], starts, axis=0), rows[starts]
        self.slope_squares[rows_once] += (total**2).mean(axis=1)
        self.weights[rows_once] -= rate * total / np.sqrt(self.slope_squares[rows_once])[:, None]
        self.used[rows_once] += np.diff(starts, append=len(rows))


def _encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Encoded texts a few at a time, with their flat ids and the number of each text's."""
    for batch in batches:
        for part in text_slices(batch, "ids", IDS_BYTES):
            ids = np.frombuffer(b"".join(part.column("ids").to_pylist()), "<u2").astype(np.int32)
            yield part, ids, part.column("n_tokens").to_numpy()


def _packed_rows(part: int, rows: np.ndarray, used: np.ndarray, state: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([{"part": part, "rows": rows.tobytes(), "used": used.tobytes(), "state": state.tobytes()}], PACKED)


def encode_documents(documents: DataFrame, tokenizer_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Store each text's subword ids, two bytes each: ``key``, ``n_tokens``, ``ids``."""
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = documents.sparkSession.sparkContext.broadcast(file.read())

    @releasing
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = TextTokenizer(shared.value)
        for batch in batches:
            for part in text_slices(batch, "text", SLICE_BYTES):
                flat, sizes = tokenizer.encode(part.column("text"))
                ends = 2 * np.cumsum(sizes)
                packed = flat.astype("<u2").tobytes()
                ids = [packed[end - 2 * size : end] for end, size in zip(ends.tolist(), sizes.tolist(), strict=True)]
                columns = [part.column("key"), pa.array(sizes, pa.int64()), pa.array(ids, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["key", "n_tokens", "ids"])

    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return stored(rows.mapInArrow(run, f"key {kind}, n_tokens long, ids binary"), "subwords")


def count_tokens(encoded: DataFrame, vocabulary: int) -> np.ndarray:
    """How often each token of the vocabulary occurs in all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocabulary, np.int64)
        for _, ids, _ in _encoded(batches):
            counts += np.bincount(ids, minlength=vocabulary)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["token", "found"])

    partial = encoded.select("n_tokens", "ids").mapInArrow(run, "token long, found long")
    table = partial.groupBy("token").agg(F.sum("found").alias("found")).toArrow()
    counts = np.zeros(vocabulary, np.int64)
    counts[table.column("token").to_numpy()] = table.column("found").to_numpy()
    return counts


def train_network(encoded: DataFrame, counts: np.ndarray, passes: int = 2, step: int = 2, width: int = 16) -> WindowNetwork:
    """Train on every place of all texts: on every ``step``-th in a pass, and on the next ones in the next.

    ``step`` is at most ``passes``, so no place is left out.  If they are equal, each place is seen once.

    After each pass a row of weights becomes the mean over all tasks, weighted by
    how often each task used it.  Rows are averaged in parts, so no task holds the
    weights of many others; the result is as large as the vocabulary.
    """
    if not 1 <= step <= passes:
        raise ValueError(f"{passes} passes at every {step}th place leave places out")
    context = encoded.sparkSession.sparkContext
    network = WindowNetwork(counts, width)
    schema = "part int, rows binary, used binary, state binary"

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for found in batch.to_pylist():
                rows, used = np.frombuffer(found["rows"], np.int64), np.frombuffer(found["used"], np.int64)
                if found["part"] not in sums:
                    length = len(counts) * (len(OFFSETS) + 1) // PARTS + 1
                    sums[found["part"]] = np.zeros((length, width + 1)), np.zeros(length, np.int64)
                total, times = sums[found["part"]]
                total[rows // PARTS] += used[:, None] * np.frombuffer(found["state"], np.float32).reshape(-1, width + 1)
                times[rows // PARTS] += used
        for part, (total, times) in sums.items():
            rows = np.flatnonzero(times)
            yield _packed_rows(part, rows * PARTS + part, times[rows], (total[rows] / times[rows, None]).astype(np.float32))

    for number in range(passes):
        shared = context.broadcast(network)

        @releasing
        def learn(batches: Iterator[pa.RecordBatch], shared=shared, number=number) -> Iterator[pa.RecordBatch]:
            own = shared.value.copy()
            random = np.random.default_rng([number, TaskContext.get().partitionId()])
            for _, ids, sizes in _encoded(batches):
                in_text = np.arange(len(ids)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                chosen = random.permutation(np.flatnonzero((in_text + number) % step == 0))
                own.train(own.windows(ids, sizes)[chosen], ids[chosen])
            for part in range(PARTS):
                rows = np.flatnonzero(own.used[part::PARTS]) * PARTS + part
                yield _packed_rows(part, rows, own.used[rows], own.state[rows])

        learned = encoded.select("n_tokens", "ids").mapInArrow(learn, schema)
        for found in learned.repartition(PARTS, "part").mapInArrow(average, schema).toArrow().to_pylist():
            rows = np.frombuffer(found["rows"], np.int64)
            network.state[rows] = np.frombuffer(found["state"], np.float32).reshape(-1, width + 1)
            network.used[rows] += np.frombuffer(found["used"], np.int64)
    return network


def score_documents(
    documents: DataFrame, tokenizer_path: str, key: str = "doc_id", text: str = "text", passes: int = 2, step: int = 2
) -> DataFrame:
    """Per document: ``key``, ``n_tokens``, ``log_likelihood`` and ``mean_log_likelihood``.

    The log-likelihood sums each token's given its neighbours.  Null and empty
    texts have no tokens, a sum of 0 and a null mean; rows with null or repeated
    keys are scored each, and equal texts alike.  The tokenizer may have at most
    65,535 tokens.  See :func:`train_network` for ``passes`` and ``step``.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        vocabulary = TextTokenizer(file.read()).tokenizer.get_vocab_size()
    if vocabulary > 0xFFFF:
        raise ValueError(f"{vocabulary} tokens do not fit two bytes")
    encoded = encode_documents(documents, tokenizer_path, key, text)
    network = train_network(encoded, count_tokens(encoded, vocabulary), passes, step)
    shared = documents.sparkSession.sparkContext.broadcast(network)

    @releasing
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = shared.value
        for part, ids, sizes in _encoded(batches):
            sums = np.concatenate([[0.0], np.cumsum(network.log_probabilities(network.windows(ids, sizes), ids))])
            ends = np.cumsum(sizes)
            columns = [part.column("key"), part.column("n_tokens"), pa.array(sums[ends] - sums[ends - sizes])]
            yield pa.RecordBatch.from_arrays(columns, ["key", "n_tokens", "log_likelihood"])

    scored = encoded.mapInArrow(run, f"key {encoded.schema['key'].dataType.simpleString()}, n_tokens long, log_likelihood double")
    mean = F.when(F.col("n_tokens") > 0, F.col("log_likelihood") / F.col("n_tokens"))
    return scored.withColumn("mean_log_likelihood", mean).withColumnRenamed("key", key)
