"""A small causal self-attention model over classes of subwords, in numpy.

Texts are streams of blocks of ``BLOCK`` positions. A block's positions see themselves, what
comes before them in their block, and the whole block before: windows of two blocks
overlap by one, and each position is scored in one window only.

What a position asks, offers and passes on depends on its class alone, so it is computed once for each class,
or pair of classes, and then looked up. The next class is predicted in two steps: first its group, of about as many
classes as there are groups, then the class within that group. The chances of all classes add up to one.
"""

from __future__ import annotations

import math

import numpy as np

BLOCK = 16
WIDTH = 24
HIDDEN = 48
BATCH_BLOCKS = 128
_DISTANCE = np.clip(np.arange(BLOCK)[:, None] + BLOCK - np.arange(2 * BLOCK)[None, :], 0, 2 * BLOCK - 1)
_CAUSAL = (np.arange(2 * BLOCK)[None, :] <= np.arange(BLOCK)[:, None] + BLOCK).astype(np.float32)
_MOST = 70  # exponents are kept within this, so that no sum of powers is 0 or infinite


def new_model(shares: np.ndarray, seed: int = 0) -> dict[str, np.ndarray]:
    """Random weights that predict little more than the ``shares`` of the classes.

    One more input than there are classes stands for the padding before and after a text.
    """
    rng, classes = np.random.default_rng(seed), len(shares)

    def weights(*shape: int) -> np.ndarray:
        return (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)

    members = _members(classes)
    grouped = np.add.reduceat(shares, np.arange(0, classes, members))
    return {"embed": 0.3 * rng.standard_normal((classes + 1, WIDTH)).astype(np.float32), "query": weights(WIDTH, WIDTH),
            "key": weights(WIDTH, WIDTH), "value": weights(WIDTH, WIDTH), "near": np.zeros(2 * BLOCK, np.float32),
            "in": weights(2 * WIDTH, HIDDEN), "in_bias": np.zeros(HIDDEN, np.float32),
            "group": np.float32(0.1) * weights(HIDDEN, len(grouped)), "group_bias": np.log(grouped).astype(np.float32),
            "out": np.float32(0.1) * weights(HIDDEN, classes), "out_bias": np.log(shares).astype(np.float32)}


def _members(classes: int) -> int:
    """The number of classes in each group but the last, which may have fewer."""
    return math.isqrt(classes - 1) + 1


def to_blocks(texts: list[np.ndarray], padding: int) -> tuple[np.ndarray, np.ndarray]:
    """Inputs and next classes of all texts in blocks, with a block of padding before each text.

    A text is an array of classes; its first one is only read, not predicted. Where nothing follows, the next
    class is -1.
    """
    sizes = np.array([BLOCK + -(-max(len(text) - 1, 0) // BLOCK) * BLOCK for text in texts], int)
    inputs, nexts = np.full(sizes.sum(), padding), np.full(sizes.sum(), -1)
    for start, text in zip((sizes.cumsum() - sizes + BLOCK).tolist(), texts):
        inputs[start:start + len(text) - 1] = text[:-1]
        nexts[start:start + len(text) - 1] = text[1:]
    return inputs.reshape(-1, BLOCK), nexts.reshape(-1, BLOCK)


def _windows(blocks: np.ndarray) -> np.ndarray:
    return np.concatenate([blocks[:-1], blocks[1:]], axis=1)


def _powers(exponents: np.ndarray, most: int = _MOST) -> np.ndarray:
    np.minimum(exponents, most, out=exponents)
    np.maximum(exponents, -most, out=exponents)
    return np.exp(exponents, out=exponents)


def _lookups(model: dict) -> dict[str, np.ndarray]:
    """What depends on classes alone. The last row of the output weights is their bias."""
    embed, classes, groups = model["embed"], len(model["out_bias"]), len(model["group_bias"])
    asked, offered = embed @ model["query"] * embed.dtype.type(WIDTH**-0.5), embed @ model["key"]
    pair = _powers(asked @ offered.T, _MOST // 2)
    pair[:, -1], pair[-1] = 0, 1  # nothing sees the padding but itself
    out = np.zeros((HIDDEN + 1, groups * _members(classes)), embed.dtype)
    out[:-1, :classes], out[-1, :classes], out[-1, classes:] = model["out"], model["out_bias"], -np.inf
    return {"asked": asked, "offered": offered, "pair": pair,
            "near": _powers(model["near"].copy(), _MOST // 2)[_DISTANCE] * _CAUSAL,
            "value": np.append(embed @ model["value"], np.ones((len(embed), 1), embed.dtype), axis=1),
            "own": embed @ model["in"][:WIDTH] + model["in_bias"],
            "group": np.append(model["group"], model["group_bias"][None], axis=0),
            "out": out.reshape(HIDDEN + 1, groups, -1).transpose(1, 0, 2).copy()}


def _forward(model: dict, known: dict, inputs: np.ndarray, nexts: np.ndarray) -> dict[str, np.ndarray]:
    """All steps for the blocks after the first. From ``real`` on, rows are the positions that something follows,
    in the order of the group of what follows."""
    windows, (groups, _, members) = _windows(inputs), known["out"].shape
    pairs = inputs[1:, :, None] * len(model["embed"]) + windows[:, None, :]
    weight = known["pair"].take(pairs)
    weight *= known["near"]
    value = known["value"].take(windows, axis=0)
    heard, nexts = (weight @ value).reshape(-1, WIDTH + 1), nexts[1:].ravel()
    group = (nexts // members).astype(np.int16)
    real = np.argsort(group, kind="stable")
    ends = np.searchsorted(group[real], np.arange(groups + 1))
    real, ends = real[ends[0]:], (ends - ends[0]).tolist()
    heard, own, nexts = heard.take(real, axis=0), inputs[1:].ravel()[real], nexts[real]
    total, heard = heard[:, WIDTH:], heard[:, :WIDTH] / heard[:, WIDTH:]
    hidden = np.ones((len(real), HIDDEN + 1), heard.dtype)
    np.matmul(heard, model["in"][WIDTH:], out=hidden[:, :-1])
    hidden[:, :-1] += known["own"].take(own, axis=0)
    np.maximum(hidden, 0, out=hidden)
    within = np.empty((len(real), members), heard.dtype)
    for start, end, out in zip(ends, ends[1:], known["out"]):
        np.matmul(hidden[start:end], out, out=within[start:end])
    rows, logs, steps = np.arange(len(real)), np.zeros(len(real), heard.dtype), []
    for powers, chosen in ((hidden @ known["group"], nexts // members), (within, nexts % members)):
        _powers(powers)
        sums = powers @ np.ones(powers.shape[1], heard.dtype)
        logs += np.log(powers[rows, chosen]) - np.log(sums)
        steps.append((powers, sums, (rows, chosen)))
    return {"pairs": pairs, "weight": weight, "value": value, "real": real, "ends": ends, "own": own, "total": total,
            "heard": heard, "hidden": hidden, "steps": steps, "logs": logs}


def log_chances(model: dict, inputs: np.ndarray, nexts: np.ndarray, at_once: int = BATCH_BLOCKS) -> np.ndarray:
    """The natural logarithm of the chance of each next class, 0 where none follows."""
    found, known = np.zeros(nexts.shape, np.float32), _lookups(model)
    for start in range(1, len(inputs), at_once):
        some = slice(start - 1, start + at_once)
        f = _forward(model, known, inputs[some], nexts[some])
        found[start:start + at_once].reshape(-1)[f["real"]] = f["logs"]
    return found


def _by_class(classes: np.ndarray, rows: np.ndarray, number: int) -> np.ndarray:
    """The sums of the rows of each class."""
    order, numbers = np.argsort(classes.astype(np.int16), kind="stable"), np.bincount(classes, minlength=number)
    there, sums = numbers > 0, np.zeros((number, rows.shape[1]), rows.dtype)
    if len(rows):
        sums[there] = np.add.reduceat(rows.take(order, axis=0), (numbers.cumsum() - numbers)[there], axis=0)
    return sums


def gradients(model: dict, inputs: np.ndarray, nexts: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the mean loss over the blocks after the first."""
    known = _lookups(model)
    f, embed = _forward(model, known, inputs, nexts), model["embed"]
    real, hidden, weight, size = f["real"], f["hidden"], f["weight"], embed.dtype.type(max(len(f["real"]), 1))
    for powers, sums, chosen in f["steps"]:
        powers /= (sums * size)[:, None]
        powers[chosen] -= 1 / size
    d_group, d_within = (powers for powers, _, _ in f["steps"])
    d_hidden, d_out = d_group @ model["group"].T, np.zeros_like(known["out"])
    for group, (start, end) in enumerate(zip(f["ends"], f["ends"][1:])):
        d_hidden[start:end] += d_within[start:end] @ known["out"][group, :-1].T
        np.matmul(hidden[start:end].T, d_within[start:end], out=d_out[group])
    d_hidden *= hidden[:, :-1] > 0
    d_group, d_out = hidden.T @ d_group, d_out.transpose(1, 0, 2).reshape(HIDDEN + 1, -1)[:, :len(model["out_bias"])]

    heard = d_hidden @ model["in"][WIDTH:].T
    heard /= f["total"]
    d_heard = np.zeros((inputs[1:].size, WIDTH + 1), embed.dtype)
    d_heard[real, :WIDTH], d_heard[real, WIDTH] = heard, -np.einsum("ij,ij->i", heard, f["heard"])
    d_heard = d_heard.reshape(-1, BLOCK, WIDTH + 1)
    d_windows = weight.transpose(0, 2, 1) @ d_heard
    d_blocks = np.zeros((*inputs.shape, WIDTH + 1), embed.dtype)
    d_blocks[:-1] += d_windows[:, :BLOCK]
    d_blocks[1:] += d_windows[:, BLOCK:]
    d_weight = d_heard @ f["value"].transpose(0, 2, 1)
    d_weight *= weight

    d_pair = np.bincount(f["pairs"].ravel(), d_weight.ravel(), len(embed)**2).astype(embed.dtype)
    d_pair = d_pair.reshape(len(embed), -1)
    d_asked, d_offered = d_pair @ known["offered"] * embed.dtype.type(WIDTH**-0.5), d_pair.T @ known["asked"]
    d_value = _by_class(inputs.ravel(), d_blocks.reshape(-1, WIDTH + 1), len(embed))[:, :WIDTH]
    d_own = _by_class(f["own"], d_hidden, len(embed))
    return {"embed": d_asked @ model["query"].T + d_offered @ model["key"].T + d_value @ model["value"].T
            + d_own @ model["in"][:WIDTH].T,
            "query": embed.T @ d_asked, "key": embed.T @ d_offered, "value": embed.T @ d_value,
            "near": np.bincount(_DISTANCE.ravel(), d_weight.sum(axis=0).ravel(), 2 * BLOCK).astype(embed.dtype),
            "in": np.concatenate([embed.T @ d_own, f["heard"].T @ d_hidden]), "in_bias": d_own.sum(axis=0),
            "group": d_group[:-1], "group_bias": d_group[-1], "out": d_out[:-1], "out_bias": d_out[-1]}


def runs(blocks: int) -> np.ndarray:
    """Where runs of ``BATCH_BLOCKS`` blocks and the one before them start, so that every block but the first is
    predicted in one of them."""
    last = max(0, blocks - BATCH_BLOCKS - 1)
    return np.minimum(np.arange(0, max(1, blocks - 1), BATCH_BLOCKS), last)


def train(model: dict, inputs: np.ndarray, nexts: np.ndarray, steps: int, rate: float = 3e-3,
          seed: int = 0) -> dict[str, np.ndarray]:
    """``model`` after ``steps`` steps of Adam, each over a run of blocks. All runs come once, in random order,
    before any comes again."""
    names, sizes = list(model), [value.size for value in model.values()]
    flat = np.concatenate([value.ravel() for value in model.values()])
    model = {name: part.reshape(model[name].shape) for name, part in zip(names, np.split(flat, np.cumsum(sizes)[:-1]))}
    mean, square = np.zeros_like(flat), np.zeros_like(flat)
    rng, starts = np.random.default_rng(seed), runs(len(inputs))
    for step in range(1, steps + 1):
        turn = (step - 1) % len(starts)
        if turn == 0:
            starts = rng.permutation(starts)
        some = slice(starts[turn], starts[turn] + BATCH_BLOCKS + 1)
        found = gradients(model, inputs[some], nexts[some])
        gradient = np.concatenate([found[name].ravel() for name in names])
        mean += 0.1 * (gradient - mean)
        square += 0.01 * (gradient**2 - square)
        slope = mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        flat -= np.float32(rate * min(1, 2 * (1 - step / (steps + 1)))) * slope  # the model's arrays are parts of it
    return model
