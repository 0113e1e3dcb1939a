"""A gated recurrent network over a small vocabulary, in numpy.

The output is factored into classes of CLASS symbols: the probability of a
symbol is that of its class times that of the symbol in its class. Texts run in
windows of WINDOW steps; gradients stop at a window's start, the state goes on.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np

CLASS, STATE, WINDOW = 32, 16, 32
#: Texts that are learned side by side.
LANES = 512
#: Longer gradients are shortened to this norm.
LARGEST_GRADIENT = 0.5


def initial_parameters(counts: np.ndarray, seed: int = 5) -> dict[str, np.ndarray]:
    """Parameters that give each symbol its share of `counts` (a multiple of CLASS long, most frequent first)."""
    rng = np.random.default_rng(seed)
    size = len(counts)
    by_class = counts.reshape(-1, CLASS).astype(float)
    tiny = 1e-9 * max(counts.sum(), 1)

    def small(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.1, shape)

    found = {
        "input": small(size + 1, 3 * STATE),
        "carry": small(STATE, 3 * STATE),
        "classes": small(STATE, size // CLASS) * 0.1,
        "class_bias": np.log(by_class.sum(axis=1) + tiny),
        "symbols": small(size // CLASS, STATE, CLASS) * 0.1,
        "symbol_bias": np.log(by_class + tiny),
    }
    return {name: value.astype(np.float32) for name, value in found.items()}


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def run(p: dict, inputs: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, list[tuple]]:
    """States after each step of (steps, texts) inputs, and what the way back needs."""
    states, kept = np.empty((*inputs.shape, STATE), np.float32), []
    for t, symbols in enumerate(inputs):
        x, g = p["input"][symbols], state @ p["carry"]
        gates = sigmoid(x[:, : 2 * STATE] + g[:, : 2 * STATE])
        keep, reset = gates[:, :STATE], gates[:, STATE:]
        new = np.tanh(x[:, 2 * STATE :] + reset * g[:, 2 * STATE :])
        kept.append((state, keep, reset, new, g[:, 2 * STATE :]))
        states[t] = state = new + keep * (state - new)
    return states, kept


def log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(axis=1, keepdims=True)
    return x - np.log(np.exp(x).sum(axis=1, keepdims=True))


def outputs(p: dict, h: np.ndarray, targets: np.ndarray, gradient: dict | None = None) -> tuple[np.ndarray, np.ndarray | None]:
    """Log probability of each target after its state; with `gradient`, adds to it and returns that of the states."""
    rows, (kinds, places) = np.arange(len(h)), np.divmod(targets, CLASS)
    by_class = log_softmax(h @ p["classes"] + p["class_bias"])
    logs, back = by_class[rows, kinds], None
    if gradient is not None:
        off = np.exp(by_class)
        off[rows, kinds] -= 1
        gradient["classes"] += h.T @ off
        gradient["class_bias"] += off.sum(axis=0)
        back = off @ p["classes"].T
    order = np.argsort(kinds, kind="stable")
    ends = np.searchsorted(kinds[order], np.arange(len(p["symbols"]) + 1))
    for kind in np.flatnonzero(np.diff(ends)):
        own = order[ends[kind] : ends[kind + 1]]
        within, at = log_softmax(h[own] @ p["symbols"][kind] + p["symbol_bias"][kind]), (np.arange(len(own)), places[own])
        logs[own] += within[at]
        if gradient is not None:
            off = np.exp(within)
            off[at] -= 1
            gradient["symbols"][kind] += h[own].T @ off
            gradient["symbol_bias"][kind] += off.sum(axis=0)
            back[own] += off @ p["symbols"][kind].T
    return logs, back


def go_back(p: dict, inputs: np.ndarray, kept: list[tuple], of_states: np.ndarray, gradient: dict) -> None:
    """Adds the gradient of one window, from that of its states."""
    later, of_inputs = np.zeros_like(of_states[0]), np.empty((*inputs.shape, 3 * STATE), np.float32)
    for t in range(len(inputs) - 1, -1, -1):
        before, keep, reset, new, carried = kept[t]
        total = of_states[t] + later
        of_new = total * (1 - keep) * (1 - new * new)
        of_keep = total * (before - new) * keep * (1 - keep)
        of_reset = of_new * carried * reset * (1 - reset)
        of_inputs[t] = np.concatenate([of_keep, of_reset, of_new], axis=1)
        of_carry = np.concatenate([of_keep, of_reset, of_new * reset], axis=1)
        gradient["carry"] += before.T @ of_carry
        later = total * keep + of_carry @ p["carry"].T
    symbols = inputs.ravel()
    order = np.argsort(symbols, kind="stable")
    starts = np.flatnonzero(np.diff(symbols[order], prepend=-1))
    gradient["input"][symbols[order][starts]] += np.add.reduceat(of_inputs.reshape(-1, 3 * STATE)[order], starts)


def windows(texts: list[np.ndarray], start: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(texts that go on, inputs, targets) of each window; texts must come longest first.

    Inputs are the symbols before the targets, `start` at first. Targets after
    the end of a text are -1.
    """
    lengths = np.array([len(t) for t in texts])
    for at in range(0, int(lengths[0]) if len(texts) else 0, WINDOW):
        going = int(np.searchsorted(-lengths, -at, "left"))
        steps = min(WINDOW, int(lengths[0]) - at)
        seen = np.full((steps + 1, going), -1, np.int64)
        for i, text in enumerate(texts[:going]):
            part = text[max(at - 1, 0) : at + steps]
            seen[int(at == 0) : int(at == 0) + len(part), i] = part
        if at == 0:
            seen[0] = start
        yield going, np.where(seen[:-1] < 0, start, seen[:-1]), seen[1:]


def log_likelihood(p: dict, texts: list[np.ndarray], group: int = 8192) -> np.ndarray:
    """Natural log probability of each whole text, given as symbol numbers."""
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    total = np.zeros(len(texts))
    for first in range(0, len(order), group):
        own = order[first : first + group]
        state = np.zeros((len(own), STATE), np.float32)
        for going, inputs, targets in windows([texts[i] for i in own], len(p["input"]) - 1):
            states, _ = run(p, inputs, state[:going])
            state[:going] = states[-1]
            real = targets >= 0
            logs, _ = outputs(p, states[real], targets[real])
            total[np.array(own[:going])] += np.bincount(np.nonzero(real)[1], logs, going)
    return total


def lanes(texts: Iterable[np.ndarray], start: int, width: int = LANES) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(lanes that go on with their text, inputs, targets) of each window, with up to `width` texts side by side.

    A lane whose text has ended takes the next one, so windows stay full however
    much the texts differ in length. Otherwise as `windows`; the first array has
    the lane's place in the window before, or -1 for a new text.
    """
    texts, going = iter(texts), []
    while True:
        places = [place for place, (text, at) in enumerate(going) if at < len(text)]
        going = [going[place] for place in places]
        new = [(text, 0) for text in islice(texts, width - len(going))]
        going += new
        if not going:
            return
        steps = min(WINDOW, max(len(text) - at for text, at in going))
        seen = np.full((len(going), steps + 1), -1, np.int64)
        for i, (text, at) in enumerate(going):
            part = text[max(at - 1, 0) : at + steps]
            seen[i, int(at == 0) : int(at == 0) + len(part)] = part
            going[i] = (text, at + steps)
        seen[len(places) :, 0] = start
        seen = np.ascontiguousarray(seen.T)
        yield np.array(places + [-1] * len(new)), np.where(seen[:-1] < 0, start, seen[:-1]), seen[1:]


class Trainer:
    """Fits parameters by truncated backpropagation, with Adam steps."""

    def __init__(self, parameters: dict, rate: float = 0.01):
        self.p = {name: value.copy() for name, value in parameters.items()}
        self.first = {name: np.zeros_like(value) for name, value in self.p.items()}
        self.second = {name: np.zeros_like(value) for name, value in self.p.items()}
        self.rate, self.steps, self.seen = rate, 0, 0

    def learn(self, texts: Iterable[np.ndarray]) -> None:
        """Learns every symbol of the texts, which are taken as they are needed."""
        state = np.zeros((1, STATE), np.float32)
        for places, inputs, targets in lanes(texts, len(self.p["input"]) - 1):
            state = np.where(places[:, None] < 0, np.float32(0), state[places])
            states, kept = run(self.p, inputs, state)
            state = states[-1]
            gradient = {name: np.zeros_like(value) for name, value in self.p.items()}
            real = targets >= 0
            back = np.zeros_like(states)
            _, back[real] = outputs(self.p, states[real], targets[real], gradient)
            go_back(self.p, inputs, kept, back, gradient)
            self.step(gradient, int(real.sum()))

    def step(self, gradient: dict, tokens: int) -> None:
        self.steps, self.seen = self.steps + 1, self.seen + tokens
        rate = self.rate * np.sqrt(1 - 0.99**self.steps) / (1 - 0.9**self.steps) / np.sqrt(1 + self.steps / 200)
        norm = np.sqrt(sum(float(np.square(g).sum()) for g in gradient.values())) / tokens
        for name, g in gradient.items():
            g /= tokens * max(1.0, norm / LARGEST_GRADIENT)
            self.first[name] += 0.1 * (g - self.first[name])
            self.second[name] += 0.01 * (g * g - self.second[name])
            self.p[name] -= (rate * self.first[name] / (np.sqrt(self.second[name]) + 1e-8)).astype(np.float32)
