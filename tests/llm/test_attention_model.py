"""The batched self-attention model against a plain pass, place by place, over made-up classes."""

import math

import numpy as np
import pytest

from runoff.llm import attention_model as model


def plain_chances(w, window):
    """Chances of all classes after the last id of ``window``, worked out for that place alone."""
    x = [w["embed"][c] + w["place"][i] for i, c in enumerate(window)]
    query = x[-1] @ w["q"]
    looks = [math.exp(query @ (other @ w["k"]) / math.sqrt(model.WIDTH)) for other in x]
    h = x[-1] + sum(look * (other @ w["v"]) for look, other in zip(looks, x)) / sum(looks)
    y = h + np.maximum(h @ w["up"], 0) @ w["down"]
    groups = np.exp(y @ w["group"] + w["group_bias"])
    members = np.exp(np.einsum("i,gij->gj", y, w["member"]) + w["member_bias"])
    return (groups / groups.sum())[:, None] * members / members.sum(1, keepdims=True)


@pytest.mark.parametrize("length", [1, 2, 31, 32, 33, 56, 57, 200])
def test_every_id_is_scored_once_as_in_a_plain_pass(length):
    w = model.parts(model.new_weights())
    classes = np.random.default_rng(length).integers(0, model.CLASSES, length).astype(np.uint8)
    inputs, targets, real = model.windows(classes, 7)
    assert targets[real].tolist() == classes.tolist()
    got = iter(model.forward(w, inputs, targets, real)[0])
    for row, marks in enumerate(real):
        for place in np.flatnonzero(marks):
            all_chances = plain_chances(w, inputs[row, : place + 1])
            assert all_chances.sum() == pytest.approx(1, abs=1e-4)
            assert next(got) == pytest.approx(all_chances.ravel()[targets[row, place]], rel=1e-3)


def test_gradients_match_differences():
    classes = np.random.default_rng(1).integers(0, 40, 70).astype(np.uint8)
    batch = model.windows(classes, 0)
    weights = model.new_weights().astype(float)
    got = model.gradients(model.parts(weights), *batch)

    def loss(vector):
        return -np.log(model.forward(model.parts(vector), *batch)[0].astype(float)).mean()

    starts = np.cumsum([0, *model.SIZES[:-1]])
    for at in starts + np.argmax([np.pad(abs(p), (0, max(model.SIZES) - len(p))) for p in np.split(got, starts[1:])], axis=1):
        step = np.zeros_like(weights)
        step[at] = 2e-3
        assert got[at] == pytest.approx((loss(weights + step) - loss(weights - step)) / 4e-3, rel=0.02, abs=1e-4)


def test_training_learns_a_repeating_text():
    inputs, targets, real = batch = model.windows(np.tile(np.arange(0, 250, 25, dtype=np.uint8), 60), 0)
    weights, places = model.train(model.new_weights(), [batch] * 150)
    assert places == 150 * 600
    assert model.forward(model.parts(weights), inputs, targets, real)[0][40:].min() > 0.5


def test_shares_are_expected_before_learning():
    shares = np.random.default_rng(2).dirichlet(np.ones(model.CLASSES))
    w = model.parts(model.new_weights(shares))
    w["group"][:] = w["member"][:] = 0
    inputs, targets, real = model.windows(np.arange(model.CLASSES).astype(np.uint8), 0)
    assert model.forward(w, inputs, targets, real)[0] == pytest.approx(shares, rel=1e-3)
