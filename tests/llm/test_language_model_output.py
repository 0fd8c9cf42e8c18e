"""Word probabilities of the language model, on weights made for the tests."""

import numpy as np
import pytest

from logis.llm.recurrent_lm import CLASSES, NEAR, UNITS, WORDS, Counts, Network


@pytest.mark.parametrize("scale", [1, 300])
def test_probabilities_equal_a_plain_softmax(scale):
    """With small weights, and with large ones whose scores are far from their biases."""
    draw = np.random.default_rng(4)
    counts = np.sort(draw.integers(1, 10**6, WORDS))[::-1]
    model = Network(Counts(np.arange(WORDS, dtype=np.uint64), counts, np.arange(WORDS), int(counts.sum()) + 1000, WORDS + 500))
    for name in ("class", "word"):
        model.weights[name] *= np.float32(scale)
    w = {k: v.astype(np.float64) for k, v in model.weights.items()}
    assert (np.abs(w["word"]).sum(axis=1).max() < NEAR) == (scale == 1)

    h = np.tanh(draw.normal(size=(500, UNITS)) * 3).astype(np.float32)
    words = draw.integers(0, WORDS + 1, 500)
    log_share = lambda scores, at: scores[at] - scores.max() - np.log(np.exp(scores - scores.max()).sum())
    expected = []
    for state, word in zip(h.astype(np.float64), words):
        group, inside = divmod(int(word), WORDS // CLASSES)
        found = log_share(state @ w["class"] + w["class_bias"], group)
        expected.append(found + (log_share(state @ w["word"][group] + w["word_bias"][group], inside) if word < WORDS else 0))
    assert np.allclose(model.output(h, words), expected, atol=1e-3)
