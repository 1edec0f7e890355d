"""A small causal self-attention language model over subword symbols, in numpy.

Tokens come in blocks of BLOCK. The tokens of a block attend to the block before and to their own
past, so context windows overlap and every token is scored once, with at least BLOCK tokens
of context where the text has them. The next symbol's probability is that of its class times
that within its class, which keeps the work per token small. There are as many classes as members in
each, and enough of them for all symbols.
"""

from __future__ import annotations

import numpy as np

BLOCK, SIDE, DEPTH = 16, 32, 16
SYMBOLS = SIDE * SIDE
START, RARE, FIRST_FREE = 0, 1, 2


def new_weights(seed: int = 0, side: int = SIDE) -> dict[str, np.ndarray]:
    """Weights for side * side symbols. RARE, which training never meets, adds nothing to its context."""
    rng = np.random.default_rng(seed)
    shapes = {
        "embed": (side * side, DEPTH), "query": (DEPTH, DEPTH), "key": (DEPTH, DEPTH), "value": (DEPTH, DEPTH),
        "distance": (2 * BLOCK,), "own": (DEPTH, 2 * DEPTH), "seen": (DEPTH, 2 * DEPTH), "hidden_bias": (2 * DEPTH,),
        "class": (2 * DEPTH, side), "class_bias": (side,), "member": (side, 2 * DEPTH, side), "member_bias": (side, side),
    }
    flat = ("distance", "hidden_bias", "class_bias", "member_bias")
    weights = {
        k: np.zeros(s, np.float32) if k in flat else rng.normal(0, 0.5 if k == "embed" else s[-2] ** -0.5, s).astype(np.float32)
        for k, s in shapes.items()
    }
    weights["embed"][RARE] = 0
    return weights


def blocks(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Inputs and targets [blocks, BLOCK], whether a block opens its text, and where real targets lie.

    Each text's symbols are predicted from START and the symbols before them.
    """
    sizes = np.array([len(t) for t in texts])
    padded = -(-sizes // BLOCK) * BLOCK
    starts = np.cumsum(padded) - padded
    inputs, targets = np.zeros(padded.sum(), np.int64), np.zeros(padded.sum(), np.int64)
    real = np.zeros(len(inputs), bool)
    for start, text in zip(starts, texts):
        targets[start : start + len(text)] = text
        inputs[start + 1 : start + len(text)] = text[:-1]
        real[start : start + len(text)] = True
    opens = np.zeros(len(inputs) // BLOCK, bool)
    opens[starts[sizes > 0] // BLOCK] = True
    return inputs.reshape(-1, BLOCK), targets.reshape(-1, BLOCK), opens, real


def _exponentials(scores: np.ndarray) -> np.ndarray:
    """In place. The bound, far above any score that training leads to, keeps exp finite."""
    if scores.size and scores.max() > 60:
        np.minimum(scores, 60, out=scores)
    return np.exp(scores, out=scores)


#: How far each key lies before each query; negative for the future.
_BACK = (np.arange(BLOCK)[:, None] + BLOCK) - np.arange(2 * BLOCK)[None, :]


def _windows(rows: np.ndarray) -> np.ndarray:
    """Each block's rows after those of the block before it."""
    before = np.concatenate([np.zeros_like(rows[:1]), rows[:-1]])
    return np.concatenate([before, rows], axis=1)


def log_probabilities(w: dict[str, np.ndarray], inputs: np.ndarray, targets: np.ndarray, opens: np.ndarray, keep: dict | None = None, mass_of: int = 0) -> np.ndarray:
    """Natural log probability of every target, flat; ``keep`` receives what gradients need.

    With ``mass_of``, a second row has the log probability that the symbol is of one of the first so many classes.

    What depends on one symbol alone is worked out per symbol and looked up, and probabilities are
    divided by their sums only where they are used.
    """
    side = len(w["class_bias"])
    ones = np.ones(max(side, 2 * BLOCK), np.float32)
    q, k, v = w["embed"] @ w["query"] * np.float32(DEPTH**-0.5), w["embed"] @ w["key"], w["embed"] @ w["value"]
    own = w["embed"] @ w["own"] + w["hidden_bias"]
    keys, values, queries = _windows(k.take(inputs, axis=0)), _windows(v.take(inputs, axis=0)), q.take(inputs, axis=0)
    look = queries @ keys.transpose(0, 2, 1)
    look += np.where(_BACK >= 0, w["distance"][np.maximum(_BACK, 0)], np.float32(-1e9))
    look[opens, :, :BLOCK] = -1e9
    looked = (_exponentials(look).reshape(-1, 2 * BLOCK) @ ones[: 2 * BLOCK])[:, None]
    seen = (look @ values).reshape(-1, DEPTH)
    seen /= looked
    hidden = seen @ w["seen"]
    hidden += own.take(inputs.ravel(), axis=0)
    np.maximum(hidden, 0, out=hidden)
    kind, member = np.divmod(targets.ravel(), side)
    classes = hidden @ w["class"]
    classes += w["class_bias"]
    class_sums = _exponentials(classes) @ ones[:side]
    order = np.argsort(kind.astype(np.uint16), kind="stable")
    ends = np.append(0, np.cumsum(np.bincount(kind, minlength=side)))
    members = np.empty((len(kind), side), np.float32)
    sorted_hidden = hidden.take(order, axis=0)
    for c in range(side):
        a, b = ends[c], ends[c + 1]
        if a < b:
            np.matmul(sorted_hidden[a:b], w["member"][c], out=members[a:b])
            members[a:b] += w["member_bias"][c]
    member_sums = _exponentials(members) @ ones[:side]
    at = np.arange(len(kind))
    in_class = np.empty(len(kind), np.float32)
    in_class[order] = members[at, member[order]] / member_sums
    of_class = classes[at, kind] / class_sums
    if keep is not None:
        look /= looked.reshape(*look.shape[:2], 1)
        classes /= class_sums[:, None]
        members /= member_sums[:, None]
        keep.update(x=w["embed"].take(inputs, axis=0), q=queries, keys=keys, values=values, look=look, seen=seen, hidden=hidden, kind=kind, member=member, classes=classes, order=order, ends=ends, members=members)
    found = np.log(of_class + 1e-30) + np.log(in_class + 1e-30)
    return np.stack([found, np.log(classes[:, :mass_of].sum(axis=1) / class_sums + 1e-30)]) if mass_of else found


def _unwindow(rows: np.ndarray) -> np.ndarray:
    """Adds up what each block received through its own window and through the next one's."""
    own = rows[:, BLOCK:].copy()
    own[:-1] += rows[1:, :BLOCK]
    return own


def gradients(w: dict[str, np.ndarray], inputs: np.ndarray, targets: np.ndarray, opens: np.ndarray, real: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the mean negative log probability over the real targets."""
    c: dict = {}
    log_probabilities(w, inputs, targets, opens, c)
    weight = (real / max(1, real.sum())).astype(np.float32)
    at, order, ends = np.arange(len(weight)), c["order"], c["ends"]
    g = {k: np.zeros_like(v) for k, v in w.items()}
    to_class = c["classes"]
    to_class[at, c["kind"]] -= 1
    to_class *= weight[:, None]
    g["class"], g["class_bias"] = c["hidden"].T @ to_class, to_class.sum(axis=0)
    to_hidden = to_class @ w["class"].T
    to_member = c["members"]
    to_member[at, c["member"][order]] -= 1
    to_member *= weight[order][:, None]
    sorted_hidden, back = c["hidden"][order], np.empty_like(to_hidden)
    for k in range(len(ends) - 1):
        a, b = ends[k], ends[k + 1]
        g["member"][k], g["member_bias"][k] = sorted_hidden[a:b].T @ to_member[a:b], to_member[a:b].sum(axis=0)
        back[a:b] = to_member[a:b] @ w["member"][k].T
    to_hidden[order] += back
    to_hidden *= c["hidden"] > 0
    flat_x = c["x"].reshape(-1, DEPTH)
    g["own"], g["seen"], g["hidden_bias"] = flat_x.T @ to_hidden, c["seen"].T @ to_hidden, to_hidden.sum(axis=0)
    to_x = to_hidden @ w["own"].T
    to_seen = (to_hidden @ w["seen"].T).reshape(c["q"].shape)
    look = c["look"]
    to_values = _unwindow(look.transpose(0, 2, 1) @ to_seen)
    to_look = to_seen @ c["values"].transpose(0, 2, 1)
    to_scores = look * (to_look - (to_look * look).sum(axis=-1, keepdims=True))
    g["distance"] = np.bincount(np.maximum(_BACK, 0).ravel(), (to_scores.sum(axis=0) * (_BACK >= 0)).ravel(), 2 * BLOCK).astype(np.float32)
    to_query = to_scores @ c["keys"] * np.float32(DEPTH**-0.5)
    to_keys = _unwindow(to_scores.transpose(0, 2, 1) @ c["q"])
    for name, grad in (("query", to_query), ("key", to_keys), ("value", to_values)):
        grad = grad.reshape(-1, DEPTH)
        g[name] = flat_x.T @ grad
        to_x += grad @ w[name].T
    flat, rows = inputs.ravel(), np.argsort(inputs.ravel(), kind="stable")
    found, first = np.unique(flat[rows], return_index=True)
    g["embed"][found] = np.add.reduceat(to_x[rows], first)
    return g


def train(w: dict[str, np.ndarray], texts: list[np.ndarray], least_steps: int, rate: float, seed: int = 0, batch: int = 256) -> dict[str, np.ndarray]:
    """Adam over all the texts in random order, ``batch`` blocks a step, again and again until ``least_steps``."""
    inputs, targets, opens, real = blocks(texts)
    real = real.reshape(-1, BLOCK)
    groups = -(-len(inputs) // batch)
    rng = np.random.default_rng(seed)
    w = {k: v.copy() for k, v in w.items()}
    mean, square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in "ab")
    passes = -(-least_steps // groups) if groups else 0
    step, steps = 0, passes * groups
    for _ in range(passes):
        for group in rng.permutation(groups):
            part = slice(group * batch, (group + 1) * batch)
            first = opens[part].copy()
            first[0] = True
            step += 1
            for k, g in gradients(w, inputs[part], targets[part], first, real[part].ravel()).items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                w[k] -= (rate * (1.05 - step / steps) / (1 - 0.9**step) * mean[k] / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-7)).astype(np.float32)
    return w
