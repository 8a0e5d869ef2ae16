"""A small causal self-attention model over classes of subword ids, in numpy.

One attention layer and one hidden layer predict the class of the next id in
two steps: first which group of classes it is in, then which class of that
group. Only the group that holds the id is worked out, so a place costs 32
outputs instead of 256. The forward pass takes windows in batches; a mask hides
what comes later. All weights lie in one vector, ``parts`` names its pieces.
"""

from __future__ import annotations

import numpy as np

WINDOW, STRIDE, WIDTH, HIDDEN = 32, 24, 16, 32
#: Groups of classes, and classes in each group.
GROUPS = 16
CLASSES = GROUPS * GROUPS
SHAPES = {
    "embed": (CLASSES, WIDTH), "place": (WINDOW, WIDTH), "q": (WIDTH, WIDTH), "k": (WIDTH, WIDTH), "v": (WIDTH, WIDTH),
    "up": (WIDTH, HIDDEN), "down": (HIDDEN, WIDTH), "group": (WIDTH, GROUPS), "group_bias": (GROUPS,),
    "member": (GROUPS, WIDTH, GROUPS), "member_bias": (GROUPS, GROUPS),
}
SIZES = [int(np.prod(shape)) for shape in SHAPES.values()]
#: 1 where a place may look, 0 for later places.
SEEN = np.tril(np.ones((WINDOW, WINDOW), np.float32))
SCALE = np.float32(WIDTH**-0.5)


def parts(vector: np.ndarray) -> dict[str, np.ndarray]:
    """The pieces of a vector of all weights, or of their gradients; they share its memory."""
    pieces = np.split(vector, np.cumsum(SIZES)[:-1])
    return {name: piece.reshape(shape) for (name, shape), piece in zip(SHAPES.items(), pieces)}


def new_weights(shares: np.ndarray | None = None) -> np.ndarray:
    """Random weights; with ``shares`` of all classes, these are what the model expects before it has learnt anything."""
    vector = np.random.default_rng(3).normal(0, 0.15, sum(SIZES)).astype(np.float32)
    w = parts(vector)
    w["embed"] *= 2
    w["group_bias"][:] = w["member_bias"][:] = 0
    if shares is not None:
        members = np.maximum(shares, 1e-12).reshape(GROUPS, GROUPS)
        w["group_bias"][:] = np.log(members.sum(1))
        w["member_bias"][:] = np.log(members / members.sum(1, keepdims=True))
    return vector


def _softmax(x: np.ndarray, seen: np.ndarray | None = None) -> np.ndarray:
    """Turns ``x`` into chances over its last axis, in place. Values beyond 60 count as 60, so no sum overflows."""
    np.clip(x, -60, 60, out=x)
    np.exp(x, out=x)
    if seen is not None:
        x *= seen
    x *= (1 / (x @ np.ones(x.shape[-1], x.dtype)))[..., None]
    return x


def _total(x: np.ndarray) -> np.ndarray:
    """Sums over the first axis."""
    return np.ones(len(x), x.dtype) @ x


def _looks(w: dict) -> np.ndarray:
    """The weights of queries, keys and values side by side, so that all three are one product."""
    return np.concatenate([w["q"] * SCALE, w["k"], w["v"]], axis=1)


def forward(w: dict, inputs: np.ndarray, targets: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, tuple]:
    """Chances of the targets at the places that ``real`` marks, in their order, and what the backward pass needs."""
    x = w["embed"].take(inputs, axis=0)
    x += w["place"]
    x = x.reshape(-1, WIDTH)
    q, k, v = np.split((x @ _looks(w)).reshape(*inputs.shape, 3 * WIDTH), 3, axis=2)
    attention = _softmax(q @ k.transpose(0, 2, 1), SEEN)
    mixed = (attention @ v).reshape(-1, WIDTH)
    # Places are put in the order of their target's group, so each group is one product.
    wanted = targets[real].astype(np.uint8)
    order = np.argsort(wanted, kind="stable")
    sizes = np.bincount(wanted, minlength=CLASSES)
    group, member = np.divmod(np.repeat(np.arange(CLASSES), sizes), GROUPS)
    at = np.flatnonzero(real)[order]
    h = (x + mixed).take(at, axis=0)
    up = h @ w["up"]
    np.maximum(up, 0, out=up)
    y = up @ w["down"]
    y += h
    first = y @ w["group"]
    first += w["group_bias"]
    _softmax(first)
    ends = np.append(0, np.cumsum(sizes.reshape(GROUPS, GROUPS).sum(1)))
    second = np.empty_like(first)
    for i in range(GROUPS):
        part = slice(ends[i], ends[i + 1])
        np.matmul(y[part], w["member"][i], out=second[part])
        second[part] += w["member_bias"][i]
    _softmax(second)
    places = np.arange(len(y)) * GROUPS
    chances = np.empty(len(y), np.float32)
    chances[order] = first.take(places + group) * second.take(places + member)
    return chances, (x, q, k, v, attention, mixed, h, up, at, y, first, second, places + group, places + member, ends)


def gradients(w: dict, inputs: np.ndarray, targets: np.ndarray, real: np.ndarray) -> np.ndarray:
    """Gradients of the mean cross-entropy over the places that ``real`` marks, as one vector."""
    x, q, k, v, attention, mixed, h, up, at, y, first, second, group, member, ends = forward(w, inputs, targets, real)[1]
    g = parts(vector := np.zeros(sum(SIZES), np.float32))
    for chances, own in ((first, group), (second, member)):
        chances.reshape(-1)[own] -= 1
        chances *= np.float32(1 / max(len(y), 1))
    g["group"][:], g["group_bias"][:] = y.T @ first, _total(first)
    d = first @ w["group"].T
    for i in range(GROUPS):
        part = slice(ends[i], ends[i + 1])
        g["member"][i], g["member_bias"][i] = y[part].T @ second[part], _total(second[part])
        d[part] += second[part] @ w["member"][i].T
    g["down"][:] = up.T @ d
    dup = d @ w["down"].T
    dup *= up > 0
    g["up"][:] = h.T @ dup
    d += dup @ w["up"].T
    dx = np.zeros_like(x)
    dx[at] = d
    each = dx.reshape(*inputs.shape, WIDTH)
    # Chances of a row sum to one, so their gradients' weighted sum is that of the mixed values.
    ds = each @ v.transpose(0, 2, 1)
    ds -= ((dx * mixed) @ np.ones(WIDTH, np.float32)).reshape(*inputs.shape, 1)
    ds *= attention
    looks = np.concatenate([ds @ k, ds.transpose(0, 2, 1) @ q, attention.transpose(0, 2, 1) @ each], axis=2).reshape(-1, 3 * WIDTH)
    g["q"][:], g["k"][:], g["v"][:] = np.split(x.T @ looks, 3, axis=1)
    g["q"] *= SCALE
    dx += looks @ _looks(w).T
    g["place"][:] = _total(dx.reshape(len(inputs), -1)).reshape(WINDOW, WIDTH)
    ids = inputs.ravel().astype(np.uint8)
    order, sizes = np.argsort(ids, kind="stable"), np.bincount(ids, minlength=CLASSES)
    found = np.flatnonzero(sizes)
    g["embed"][found] = np.add.reduceat(dx.take(order, axis=0), (np.cumsum(sizes) - sizes)[found])
    return vector


def windows(classes: np.ndarray, start: int, stride: int = STRIDE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Inputs, targets and places to score: windows ``stride`` apart in which every id is scored once.

    ``start`` is the class that stands before a text.
    """
    n = len(classes)
    count = 1 + max(0, -(-(n - WINDOW) // stride))
    at = np.arange(count)[:, None] * stride + np.arange(WINDOW)
    padded = np.full(count * stride + WINDOW + 1, start, np.uint8)
    padded[1 : n + 1] = classes
    score = at < n
    score[1:, : WINDOW - stride] = False
    return padded[at], padded[at + 1], score


def train(weights: np.ndarray, batches, rate: float = 0.01) -> tuple[np.ndarray, int]:
    """Adam over batches of (inputs, targets, real places); returns weights and the number of places."""
    weights, mean, square = weights.copy(), np.zeros_like(weights), np.zeros_like(weights)
    w, places = parts(weights), 0
    for step, (inputs, targets, real) in enumerate(batches, 1):
        places += int(real.sum())
        g = gradients(w, inputs, targets, real)
        mean += np.float32(0.1) * (g - mean)
        square += np.float32(0.01) * (g * g - square)
        weights -= np.float32(rate / (1 - 0.9**step)) * mean / (np.sqrt(square / np.float32(1 - 0.99**step)) + np.float32(1e-8))
    return weights, places
