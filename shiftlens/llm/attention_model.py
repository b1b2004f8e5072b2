"""A small causal self-attention model in numpy: forward pass, gradients and training.

A text is cut into windows that overlap.  Each window predicts the tokens of its
second half, so every token is predicted once, from at least ``WINDOW - STRIDE``
tokens before it.
"""

from __future__ import annotations

import numpy as np

#: Tokens that a window sees, and how many of them it predicts.
WINDOW, STRIDE = 32, 16
WIDTH = 16
#: Input ids from here on start without a meaning of their own, and so say nothing until they are learned.
SPREAD = 512
#: Scores are kept within these bounds, so that no exponential overflows.
_MOST = np.float32(40)

_GAP = WINDOW - STRIDE + np.arange(STRIDE)[:, None] - np.arange(WINDOW)  # how far back each place lies
_SEEN = _GAP >= 0
_ONES = np.ones(WINDOW, np.float32)


def start_weights(inputs: int, outputs: int, seed: int = 3) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    d = WIDTH
    shapes = {"q": (d, d), "k": (d, d), "v": (d, d), "o": (d, d), "to": (d, outputs)}
    weights = {n: rng.normal(0, s[0] ** -0.5, s).astype(np.float32) for n, s in shapes.items()}
    embed = rng.normal(0, 0.3, (inputs, d)).astype(np.float32)
    embed[SPREAD:] = 0
    return weights | {"embed": embed, "near": np.zeros(WINDOW, np.float32), "bias": np.zeros(outputs, np.float32)}


def _tables(w: dict[str, np.ndarray]) -> list[np.ndarray]:
    """Each token's own part, query, key and value; they depend on its id alone, so they are looked up."""
    return [w["embed"], w["embed"] @ (w["q"] * np.float32(WIDTH**-0.5)), w["embed"] @ w["k"], w["embed"] @ w["v"]]


def _forward(w: dict[str, np.ndarray], tables: list[np.ndarray], inputs: np.ndarray) -> dict[str, np.ndarray]:
    """Windows of input ids; each of the last ``STRIDE`` places sees itself and those before it."""
    late = inputs[:, -STRIDE:]
    x, q = np.take(tables[0], late, 0), np.take(tables[1], late, 0)
    k, v = np.take(tables[2], inputs, 0), np.take(tables[3], inputs, 0)
    a = q @ np.ascontiguousarray(k.transpose(0, 2, 1))
    a += np.where(_SEEN, w["near"][np.maximum(_GAP, 0)], -1000)  # the clipped exponential of this is next to nothing
    np.clip(a, -_MOST, _MOST, out=a)
    np.exp(a, out=a)
    a /= (a @ _ONES)[:, :, None]
    m = (a @ v).reshape(-1, WIDTH)
    return {"x": x, "q": q, "k": k, "v": v, "a": a, "m": m, "z": x.reshape(-1, WIDTH) + m @ w["o"]}


def class_logs(
    w: dict[str, np.ndarray], inputs: np.ndarray, wanted: np.ndarray, targets: np.ndarray, at_once: int = 64
) -> np.ndarray:
    """Natural log-probability of ``targets``, the classes that follow at the places ``wanted`` (ascending).

    Places count through the last ``STRIDE`` places of all windows.  Windows are
    taken ``at_once`` at a time, which keeps the arrays in the processor's cache.
    """
    tables, ones = _tables(w), np.ones(w["to"].shape[1], np.float32)
    out = np.empty(len(targets), np.float32)
    for first in range(0, len(inputs), at_once):
        lo, hi = np.searchsorted(wanted, [first * STRIDE, (first + at_once) * STRIDE])
        place, target = wanted[lo:hi] - first * STRIDE, targets[lo:hi]
        logits = _forward(w, tables, inputs[first : first + at_once])["z"] @ w["to"]
        logits += w["bias"]
        np.clip(logits, -_MOST, _MOST, out=logits)
        right = logits[place, target]
        out[lo:hi] = right - np.log(np.exp(logits, out=logits) @ ones)[place]
    return out


def gradients(
    w: dict[str, np.ndarray], inputs: np.ndarray, wanted: np.ndarray, targets: np.ndarray
) -> tuple[float, dict]:
    """Mean loss (natural log) over the wanted places, and its gradient in every weight.

    The gradient of ``embed`` comes as a pair: the rows that the inputs touch, and their gradients.
    """
    rows, inputs_at, many = np.unique(inputs, return_inverse=True, return_counts=True)
    inputs_at = inputs_at.reshape(inputs.shape)
    tables = _tables(w | {"embed": w["embed"][rows]})  # only of the ids in these windows
    f = _forward(w, tables, inputs_at)
    z, n = f["z"][wanted], np.arange(len(targets))
    p = np.exp(np.clip(z @ w["to"] + w["bias"], -_MOST, _MOST))
    p /= p.sum(1, keepdims=True)
    loss = float(-np.log(p[n, targets] + 1e-30).mean())
    p[n, targets] -= 1
    p /= len(targets)
    g = {"to": z.T @ p, "bias": p.sum(0)}
    dz = np.zeros_like(f["z"])
    dz[wanted] = p @ w["to"].T
    g["o"] = f["m"].T @ dz
    a, dm = f["a"], (dz @ w["o"].T).reshape(f["x"].shape)
    da = dm @ f["v"].transpose(0, 2, 1)
    ds = a * (da - (da * a).sum(2, keepdims=True))
    g["near"] = np.bincount(_GAP[_SEEN], ds.sum(0)[_SEEN], WINDOW).astype(np.float32)
    all_x = np.take(tables[0], inputs_at, 0)
    dx = np.zeros_like(all_x)
    dq = (ds @ f["k"]).reshape(-1, WIDTH) * np.float32(WIDTH**-0.5)
    g["q"] = f["x"].reshape(-1, WIDTH).T @ dq
    dx[:, -STRIDE:] += (dz + dq @ w["q"].T).reshape(f["x"].shape)
    for name, part in (("k", ds.transpose(0, 2, 1) @ f["q"]), ("v", a.transpose(0, 2, 1) @ dm)):
        part = part.reshape(-1, WIDTH)
        g[name] = all_x.reshape(-1, WIDTH).T @ part
        dx += (part @ w[name].T).reshape(dx.shape)
    order = np.argsort(inputs_at.ravel(), kind="stable")
    g["embed"] = rows, np.add.reduceat(dx.reshape(-1, WIDTH)[order], np.cumsum(many) - many, 0)
    return loss, g


class Trainer:
    """Weights under training by Adam steps; only rows of ``embed`` that a batch touches are moved."""

    def __init__(self, w: dict[str, np.ndarray]) -> None:
        self.w = {k: v.copy() for k, v in w.items()}
        self.mean, self.square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
        self.steps = 0
        #: How many batches touched each row of ``embed``.
        self.touched = np.zeros(len(w["embed"]), np.int64)

    def step(self, inputs: np.ndarray, wanted: np.ndarray, targets: np.ndarray, rate: float) -> None:
        _, g = gradients(self.w, inputs, wanted, targets)
        self.steps += 1
        rate = np.float32(rate * (1 - 0.99**self.steps) ** 0.5 / (1 - 0.9**self.steps))
        self.touched[g["embed"][0]] += 1
        for k in self.w:
            at, slope = g[k] if k == "embed" else (slice(None), g[k])
            mean = self.mean[k][at] + np.float32(0.1) * (slope - self.mean[k][at])
            square = self.square[k][at] + np.float32(0.01) * (slope**2 - self.square[k][at])
            self.mean[k][at], self.square[k][at] = mean, square
            self.w[k][at] -= rate * mean / (np.sqrt(square) + np.float32(1e-8))

    def rows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All moved weights as rows of ``WIDTH`` numbers: their places, the steps behind each, and the numbers."""
        table = to_rows(self.w)
        steps = np.full(len(table), self.steps)
        steps[: len(self.touched)] = self.touched
        moved = np.flatnonzero(steps)
        return moved, steps[moved], table[moved]


def to_rows(w: dict[str, np.ndarray]) -> np.ndarray:
    """The weights as one table of ``WIDTH`` columns, ``embed`` first."""
    return np.concatenate([w["embed"], *(w[k].reshape(-1, WIDTH) for k in sorted(w) if k != "embed")])


def from_rows(table: np.ndarray, like: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Weights of the same shapes as ``like`` from such a table."""
    out, at = {}, 0
    for k in ["embed", *sorted(k for k in like if k != "embed")]:
        n = like[k].size // WIDTH
        out[k] = np.ascontiguousarray(table[at : at + n].reshape(like[k].shape), np.float32)
        at += n
    return out


def windows(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts into overlapping windows; text k has the tokens ``bounds[k]`` up to ``bounds[k + 1]`` (one at least).

    Returns the place of the token that each window position holds (-1 before the
    text), which places of ``class_logs`` count, and which token each of those predicts.
    """
    sizes = np.diff(bounds)
    many = -(-sizes // STRIDE)
    text = np.repeat(np.arange(len(sizes)), many)
    first = (np.arange(len(text)) - np.repeat(np.cumsum(many) - many, many)) * STRIDE
    place = (first - (WINDOW - STRIDE) - 1)[:, None] + np.arange(WINDOW)  # each position holds the token before
    place = np.minimum(place, sizes[text][:, None] - 1)
    held = np.where(place >= 0, place + bounds[text][:, None], -1)
    target = first[:, None] + np.arange(STRIDE)
    counts = target < sizes[text][:, None]
    return held, np.flatnonzero(counts), (target + bounds[text][:, None])[counts]
