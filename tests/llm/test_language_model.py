"""Tests for the GRU (finite differences, sequential reference), token counts (brute force) and held-out gains."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from paylens.llm import jobs
from paylens.llm.gru import END_SYMBOL, GRUNetwork
from paylens.llm.language_model import (
    ModelSettings,
    fit_language_model,
    score_documents,
)
from tests.llm.corpus import (
    AT_WHITE_SPACE,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
    split_words,
)


def make_random_network() -> GRUNetwork:
    bounds = np.array([0, 1, 4, 9])
    return GRUNetwork(
        bounds,
        3,
        np.random.default_rng(0).normal(size=len(GRUNetwork(bounds, 3).weights)),
    )


def score_sequentially(network: GRUNetwork, inputs, targets, state) -> list[float]:
    def log_softmax(logits):
        return logits - np.logaddexp.reduce(logits)

    scores = []
    for symbol, target in zip(inputs, targets):
        state = state * (symbol != END_SYMBOL)
        input_proj = (
            network.embedding[symbol] @ network.from_input + network.gate_bias[:, 0]
        )
        hidden_proj = state @ network.from_state
        update_gate, reset_gate = 1 / (1 + np.exp(-input_proj[:2] - hidden_proj[:2]))
        state = update_gate * state + (1 - update_gate) * np.tanh(
            input_proj[2] + reset_gate * hidden_proj[2]
        )
        class_id = network.class_of[target]
        start, end = network.class_bounds[class_id : class_id + 2]
        symbol_log_probs = log_softmax(
            network.to_symbol[start:end] @ state + network.symbol_bias[start:end, 0]
        )
        scores.append(
            log_softmax(network.to_class @ state + network.class_bias[:, 0])[class_id]
            + symbol_log_probs[target - start]
        )
    return scores


def test_hidden_state_resets_only_at_document_boundaries(monkeypatch):
    monkeypatch.setattr("paylens.llm.gru.LANES", 4)
    monkeypatch.setattr("paylens.llm.gru.WINDOW", 3)
    network = make_random_network()
    rng = np.random.default_rng(1)
    stream = np.concatenate(
        [
            [*rng.integers(1, 9, size), END_SYMBOL]
            for size in (0, 200, 5, 0, 0, 61, 17, 90)
        ]
    )
    expected = score_sequentially(network, np.roll(stream, 1), stream, np.zeros(3))
    np.testing.assert_allclose(network.log_likelihoods(stream), expected)


def test_gradient_matches_finite_differences():
    network = make_random_network()
    rng = np.random.default_rng(2)
    symbols = rng.integers(0, 9, (8, 5))
    states = rng.normal(size=(5, 3))
    direction = rng.normal(size=network.weights.shape)
    valid_mask = np.arange(7)[:, None] < np.array([7, 7, 7, 6, 2])

    def compute_loss(step: float) -> float:
        perturbed = GRUNetwork(
            network.class_bounds, 3, network.weights + step * direction
        )
        scores = [
            score_sequentially(perturbed, seq[:-1], seq[1:], state)
            for seq, state in zip(symbols.T, states)
        ]
        return -np.sum(np.transpose(scores) * valid_mask)

    gradient = make_random_network()
    network.backpropagate(symbols[:-1], symbols[1:], valid_mask, states, gradient)
    assert gradient.weights @ direction == pytest.approx(
        (compute_loss(1e-6) - compute_loss(-1e-6)) / 2e-6, rel=1e-6
    )


def tokenize(text: str | None) -> list[str]:
    return [*split_words(text, AT_WHITE_SPACE), ""]


@pytest.mark.parametrize(
    "training",
    [[*EDGE_CASE_TEXTS, *(generate_text(200, seed) for seed in range(8))], []],
    ids=["odd", "none"],
)
def test_token_counts_and_base_scores_match_reference(spark, training):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(300, 0),
        generate_text(300, 99),
        "twice",
        "twice",
        "no id",
    ]
    doc_ids = [*range(len(texts) - 3), 70, 70, None]
    settings = ModelSettings(
        own_symbols=10, endings=7, common_words=30, epochs=1 if training else 0
    )
    model = fit_language_model(
        add_conflicting_columns(documents(spark, training), ["word", "count"]),
        settings=settings,
    )
    scored_df = score_documents(
        add_conflicting_columns(
            documents(spark, texts, doc_id=doc_ids), ["score", "row"]
        ),
        model,
    )

    counts = Counter(token for text in training for token in tokenize(text))
    assert (model.tokens, model.distinct) == (counts.total(), len(counts))
    for row, text in zip(
        scored_df.orderBy(scored_df.doc_id.asc_nulls_last()).collect(),
        texts,
        strict=True,
    ):
        frequencies = [counts[token] for token in tokenize(text)]
        base_score = sum(
            math.log10((count + 0.5) / (counts.total() + 0.5 * (len(counts) + 1)))
            for count in frequencies
        )
        assert (row.n_tokens, row.n_known, row.base_score) == (
            len(frequencies),
            np.count_nonzero(frequencies),
            pytest.approx(base_score),
        )
        assert -math.inf < row.score < 0
    assert score_documents(documents(spark, []), model).count() == 0


def test_untrained_model_first_word_probabilities_sum_to_one(spark):
    train_texts = [generate_text(150, seed) for seed in range(3)]
    model = fit_language_model(
        documents(spark, train_texts),
        settings=ModelSettings(8, 5, 1, epochs=0, common_words=20),
    )
    first_words = ["", "unseen", *set(" ".join(train_texts).split())]
    scored_df = score_documents(documents(spark, first_words), model)
    eos_score, *word_scores = (
        row.score for row in scored_df.orderBy("doc_id").collect()
    )
    assert 10**eos_score + sum(
        10 ** (score - eos_score) for score in word_scores
    ) == pytest.approx(1, abs=1e-5)


def test_learns_word_order_and_long_range_dependencies(spark):
    def generate_sentence(seed: int, agrees: bool = True) -> str:
        rng = random.Random(seed)
        pair_id = rng.randrange(2)
        return f"open{pair_id} one two three {rng.choice('abc')} close{pair_id if agrees else 1 - pair_id}"

    train_df = documents(
        spark, [generate_sentence(seed) + f" n{seed % 400}" for seed in range(6000)]
    ).repartition(3)
    model = fit_language_model(train_df, settings=ModelSettings(endings=8, epochs=3))
    held_out = [
        generate_sentence(-1),
        generate_sentence(-1, agrees=False),
        " ".join(reversed(generate_sentence(-1).split())),
    ]
    correct_row, mismatched_row, reversed_row = (
        score_documents(documents(spark, held_out), model).orderBy("doc_id").collect()
    )
    assert correct_row.score > mismatched_row.score + 1 > reversed_row.score + 2
    assert correct_row.base_score == pytest.approx(reversed_row.base_score)


def test_job_outperforms_unigram_baseline_on_held_out_documents(spark, source):
    scored = jobs.document_likelihoods(spark, source).toPandas()
    held_out = scored[scored.held_out]
    assert set(scored.train_tokens) == {scored.n_tokens[~scored.held_out].sum()}
    assert (
        held_out.score.sum() - held_out.base_score.sum()
    ) / held_out.n_tokens.sum() > 0.2
