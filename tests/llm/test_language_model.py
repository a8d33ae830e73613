"""Scores of the window network: exact sums, real order against shuffled, odd rows."""

from __future__ import annotations

import math
import os
import random

import numpy as np
import pytest

from salesmart.llm import language_model

# Sentences made up for the test, in scripts that the tokenizer cuts into pieces of characters.
SENTENCES = {
    "greek": "η θάλασσα είναι ήρεμη όταν ο άνεμος πέφτει και τα πλοία γυρίζουν στο λιμάνι",
    "cyrillic": "река течёт медленно когда снег тает и птицы снова летят на север",
    "chinese": "春天来了河水慢慢地流鸟儿又飞回北方的山里",
}


def _tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_log_probabilities_equal_a_plain_walk_and_sum_to_one():
    counts = np.array([5, 0, 40, 7, 7, 1])
    network = language_model.WindowNetwork(counts, width=3)
    draw = np.random.default_rng(1)
    network.weights[:] = draw.normal(0, 1, network.weights.shape)
    ids, sizes = np.array([2, 0, 3, 3, 5, 1], np.int32), np.array([4, 0, 2])
    windows = network.windows(ids, sizes)
    assert windows.tolist() == [[6, 6, 0, 3], [6, 2, 3, 3], [2, 0, 3, 6], [0, 3, 6, 6], [6, 6, 1, 6], [6, 5, 6, 6]]
    for window, found in zip(windows, network.log_probabilities(windows, ids), strict=True):
        every = []
        hidden = [math.tanh(sum(network.weights[k * 7 + window[k]][i] for k in range(4))) for i in range(3)]
        for token in range(6):
            chance = 1.0
            for at in range(network.path_start[token], network.path_start[token] + network.path_size[token]):
                turn = network.turns[at]
                odds = network.usual[turn] + sum(h * w for h, w in zip(hidden, network.weights[28 + turn], strict=True))
                chance /= 1 + math.exp(-network.directions[at] * odds)
            every.append(chance)
        assert math.isclose(sum(every), 1, rel_tol=1e-5)
        assert math.isclose(math.log(every[ids[0]]), found, rel_tol=1e-4)
        ids = ids[1:]


def test_untrained_network_repeats_the_token_shares():
    counts = np.array([5, 0, 40, 7])
    network = language_model.WindowNetwork(counts)
    found = network.log_probabilities(np.full((4, 4), network.edge), np.arange(4))
    assert np.allclose(np.exp(found), (counts + 1) / (counts + 1).sum(), rtol=1e-5)


@pytest.mark.parametrize("script", SENTENCES)
def test_real_order_scores_above_shuffled(spark, script):
    draw = random.Random(3)
    sentence = SENTENCES[script]
    texts = [(i, sentence[draw.randrange(8) :] + sentence[: draw.randrange(8, 30)]) for i in range(400)]
    shuffled = [(-1 - i, "".join(draw.sample(texts[i][1], len(texts[i][1])))) for i in range(20)]
    table = spark.createDataFrame(texts + shuffled, "doc_id long, text string").repartition(3)
    scores = {r.doc_id: r.mean_log_likelihood for r in language_model.score_documents(table, _tokenizer(), step=1).collect()}
    assert min(scores[i] for i in range(400)) > max(scores[-1 - i] for i in range(20))


def test_training_sees_every_place_once(spark):
    texts = [(i, " ".join(["one", "two", "three"] * i)) for i in range(40)] + [(99, "alone"), (100, None)]
    table = spark.createDataFrame(texts, "doc_id long, text string").repartition(3)
    encoded = language_model.encode_documents(table, _tokenizer())
    counts = language_model.count_tokens(encoded, 50_000)
    network = language_model.train_network(encoded, counts)
    # Every token's way through the tree begins at the root, which is the last turn.
    assert network.used[-1] == counts.sum() > 0
    with pytest.raises(ValueError):
        language_model.train_network(encoded, counts, passes=2, step=3)


def test_odd_rows_and_clashing_columns(spark):
    rows = [(1, "the same text", "a"), (1, "the same text", "b"), (None, "another text", "c"), (2, None, "d"), (3, "", "e"), (4, "long " * 400_000, "f")]
    table = spark.createDataFrame(rows, "id int, body string, ids string").selectExpr("*", "7 AS n_tokens")
    found = language_model.score_documents(table, _tokenizer(), key="id", text="body")
    assert found.columns == ["id", "n_tokens", "log_likelihood", "mean_log_likelihood"]
    scored = sorted(found.collect(), key=lambda r: (r.id or 0, r.n_tokens))
    assert [(r.id, r.n_tokens) for r in scored] == [(None, 2), (1, 3), (1, 3), (2, 0), (3, 0), (4, 400_000)]
    assert math.isclose(scored[1].log_likelihood, scored[2].log_likelihood, rel_tol=1e-6)
    assert [(r.log_likelihood, r.mean_log_likelihood) for r in scored[3:5]] == [(0, None), (0, None)]
    assert language_model.score_documents(table.limit(0), _tokenizer(), key="id", text="body").isEmpty()
