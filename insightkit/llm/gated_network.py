"""A small gated recurrent network over word classes, in numpy: forward pass, truncated backpropagation, streaming."""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

HIDDEN = 24
#: Steps between updates; gradients stop there, while the state goes on.
WINDOW = 24
#: Places whose probabilities are computed at a time, so that they stay in a core's cache.
PLACES = 1024
#: Places that lanes of unlike length may take in memory, whatever part of them is used.
ROOM = 1 << 23
#: Largest output weight, which keeps logits to where ``_exp`` holds.
LARGEST = 5
_NAMES = ("embed", "recur", "out", "out_bias", "member", "member_bias")


@dataclass
class Layout:
    """Symbols 0 .. classes * size - 1 are single words, ``size`` to a class; each further symbol is a class of its own."""

    word_classes: int
    size: int
    symbols: int

    @property
    def classes(self) -> int:
        return self.word_classes + self.symbols - self.word_classes * self.size

    def class_of(self, symbol: np.ndarray) -> np.ndarray:
        single = self.word_classes * self.size
        return np.where(symbol < single, symbol // self.size, symbol - single + self.word_classes)


def start_weights(layout: Layout, counts: np.ndarray, seed: int = 7) -> dict[str, np.ndarray]:
    """Weights that predict each symbol by its frequency alone; training improves on that."""
    rng = np.random.default_rng(seed)
    normal = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
    counts = counts + 0.5
    by_class = np.bincount(layout.class_of(np.arange(layout.symbols)), counts, layout.classes)
    words = counts[: layout.word_classes * layout.size].reshape(layout.word_classes, layout.size)
    return {
        "embed": normal(2, layout.symbols, HIDDEN), "recur": normal(2, HIDDEN, HIDDEN),
        "out": np.zeros((HIDDEN, layout.classes), np.float32), "out_bias": np.log(by_class / by_class.sum()).astype(np.float32),
        "member": np.zeros((layout.word_classes, HIDDEN, layout.size), np.float32),
        "member_bias": np.log(words / words.sum(axis=1, keepdims=True)).astype(np.float32),
    }


def _exp(x: np.ndarray) -> np.ndarray:
    """Exponential; in single precision within 1 %, which normalised probabilities allow, and up to |x| = 170.

    The bits of a float, read as a whole number, grow almost like its logarithm. The quotient of two such powers, of x / 2
    and -x / 2, cancels most of the error.
    """
    if x.dtype != np.float32:
        return np.exp(x)
    up = (x * np.float32((1 << 22) / np.log(2))).astype(np.int32)
    down = 0x3F800000 - up
    up += 0x3F800000
    return np.divide(up.view(np.float32), down.view(np.float32), out=up.view(np.float32))


def _softmax(logits: np.ndarray, chosen: np.ndarray, errors: bool = False) -> np.ndarray:
    """Probability of the chosen column in each row. With ``errors``, logits become all probabilities, less one at the chosen column."""
    place, powers = (np.arange(len(chosen)), chosen), _exp(logits)
    share = 1 / (powers @ np.ones(logits.shape[1], logits.dtype))
    found = powers[place] * share
    if errors:
        np.multiply(powers, share[:, None], out=logits)
        logits[place] -= 1
    return found


def _parts(places: int) -> list[slice]:
    return [slice(at, min(at + PLACES, places)) for at in range(0, places, PLACES)]


def _squash(x: np.ndarray) -> np.ndarray:
    """x / (1 + |x|), in place: a bounded activation like tanh, in simple arithmetic."""
    size = np.abs(x)
    size += 1
    x /= size
    return x


def _slope(y: np.ndarray) -> np.ndarray:
    """Slope of ``_squash`` where its value is ``y``."""
    slope = np.abs(y)
    np.subtract(1, slope, out=slope)
    slope *= slope
    return slope


class Network:
    """Reads blocks of (steps, lanes) symbols; each lane keeps its state from block to block until a text begins.

    A gate says how much of each part of the state stays; the rest comes from the symbol and the state before.
    """

    def __init__(self, layout: Layout, weights: dict[str, np.ndarray]) -> None:
        self.layout, self.weights = layout, weights

    def states(self, symbols: np.ndarray, begins: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray, list]:
        """The state before each symbol, the state after the block, and the squashed gate and news for the way back."""
        given, recur = np.take(self.weights["embed"], symbols, axis=1), self.weights["recur"]
        before, gates = np.empty((*symbols.shape, HIDDEN), state.dtype), []
        any_begins = begins.any(axis=1).tolist()
        for t in range(len(symbols)):
            if any_begins[t]:
                state = state * ~begins[t][:, None]
            before[t] = state
            both = state @ recur
            both += given[:, t]
            gate, new = _squash(both)
            keep = gate * 0.5
            keep += 0.5
            state = state - new
            state *= keep
            state += new
            gates.append((both, keep))
        return before, state, gates

    def _members(self, symbol: np.ndarray) -> list[tuple[int, slice]]:
        """For each class of single words, its places among sorted symbols."""
        ends = np.searchsorted(symbol, np.arange(self.layout.word_classes + 1) * self.layout.size).tolist()
        return [(c, slice(a, b)) for c, (a, b) in enumerate(zip(ends, ends[1:])) if a < b]

    def _shares(self, here: np.ndarray, symbol: np.ndarray, grad: dict[str, np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Probability of each of the sorted symbols, given the states ``here``: that of its class, times that within its class.

        With ``grad``, adds the output weights' gradients to it and returns those of the states, too.
        """
        w, members, classes = self.weights, self._members(symbol), self.layout.class_of(symbol)
        shares, ones = np.empty(len(here), here.dtype), np.ones(len(here), here.dtype)
        to_here = None if grad is None else np.empty_like(here)
        for rows in _parts(len(here)):
            logits = here[rows] @ w["out"]
            logits += w["out_bias"]
            shares[rows] = _softmax(logits, classes[rows], grad is not None)
            if grad is not None:
                grad["out"] += here[rows].T @ logits
                grad["out_bias"] += ones[rows] @ logits
                np.matmul(logits, w["out"].T, out=to_here[rows])
        inner = np.empty((members[-1][1].stop if members else 0, self.layout.size), here.dtype)
        for c, rows in members:
            np.matmul(here[rows], w["member"][c], out=inner[rows])
            inner[rows] += w["member_bias"][c]
        within = symbol[: len(inner)] % self.layout.size
        for rows in _parts(len(inner)):
            shares[rows] *= _softmax(inner[rows], within[rows], grad is not None)
        if grad is not None:
            for c, rows in members:
                grad["member"][c], grad["member_bias"][c] = here[rows].T @ inner[rows], ones[rows] @ inner[rows]
                to_here[rows] += inner[rows] @ w["member"][c].T
        return shares, to_here

    def _sorted(self, before: np.ndarray, symbols: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ``real`` places in order of their symbols, these symbols, and the states before them."""
        keys = np.where(real, symbols, self.layout.symbols).ravel().astype(np.uint16)
        order = np.argsort(keys, kind="stable")[: np.count_nonzero(real)]
        return order, np.take(keys, order).astype(np.intp), np.take(before.reshape(-1, HIDDEN), order, axis=0)

    def log_probabilities(self, before: np.ndarray, symbols: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The block's ``real`` places and the natural log probability of the symbol at each, given the state before it."""
        order, symbol, here = self._sorted(before, symbols, real)
        return order, np.log(self._shares(here, symbol)[0])

    def gradients(self, symbols: np.ndarray, begins: np.ndarray, real: np.ndarray, state: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray, float]:
        """Gradients of the summed negative log probability of the ``real`` places, the next state and that sum.

        Places that aren't real stand at the ends of their lanes.
        """
        w, n, size = self.weights, HIDDEN, self.layout.size
        before, after, gates = self.states(symbols, begins, state)
        order, symbol, here = self._sorted(before, symbols, real)
        grad = {name: np.zeros_like(w[name]) for name in _NAMES}
        shares, to_here = self._shares(here, symbol, grad)
        to_state = np.zeros_like(before)
        to_state.reshape(-1, n)[order] = to_here
        back, at_gates = np.zeros_like(state), np.empty((2, *symbols.shape, n), state.dtype)
        recur, any_begins = np.ascontiguousarray(w["recur"].transpose(0, 2, 1)), begins.any(axis=1).tolist()
        for t in range(len(symbols) - 1, -1, -1):
            both, keep = gates[t]
            slopes = _slope(both)
            slopes *= back
            change = before[t] - both[1]
            change *= 0.5
            np.multiply(slopes[0], change, out=at_gates[0, t])
            np.multiply(slopes[1], 1 - keep, out=at_gates[1, t])
            back *= keep
            back += at_gates[0, t] @ recur[0]
            back += at_gates[1, t] @ recur[1]
            back += to_state[t]
            if any_begins[t]:
                back *= ~begins[t][:, None]
        at_gates = at_gates.reshape(2, -1, n)
        grad["recur"] = before.reshape(-1, n).T @ at_gates
        ordered, one = np.take(at_gates, order, axis=1), np.take(np.eye(size, dtype=state.dtype), symbol % size, axis=0)
        ends = np.searchsorted(symbol, np.arange(0, self.layout.symbols + size, size)).tolist()
        for first, a, b in zip(range(0, self.layout.symbols, size), ends, ends[1:]):  # sums over the places of each symbol
            if a < b:
                grad["embed"][:, first : first + size] = (one[a:b].T @ ordered[:, a:b])[:, : self.layout.symbols - first]
        return grad, after, -float(np.log(shares).sum())


def blocks(texts: list[np.ndarray], lanes: int, steps: int = WINDOW) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Deals texts to lanes of like length, each text whole to one lane.

    Each block has the symbols, where texts begin, and the texts' numbers, -1 where a lane ran out of texts. Lanes leave
    from the right, once they are through.
    """
    sizes = np.array([len(text) for text in texts], np.int64)
    if not len(texts):
        return
    longest = int(sizes.max())  # all lanes take as much memory; more of them than this would mostly wait for this text
    lanes = min(lanes, len(texts), max(1 + 2 * int(sizes.sum()) // longest, ROOM // longest))
    queue, dealt = [(0, lane) for lane in range(lanes)], [[] for _ in range(lanes)]
    for number in np.argsort(-sizes, kind="stable").tolist():
        end, lane = queue[0]
        dealt[lane].append(number)
        heapq.heapreplace(queue, (end + int(sizes[number]), lane))
    ends = np.array([sizes[numbers].sum() for numbers in dealt])
    column = np.argsort(np.argsort(-ends, kind="stable"))
    shape = (-(-int(ends.max()) // steps) * steps, lanes)
    symbols, begins, numbers = np.zeros(shape, np.uint16), np.zeros(shape, bool), np.full(shape, -1, np.int32)
    for lane, texts_there in zip(column.tolist(), dealt):
        at = 0
        for number in sorted(texts_there):  # long and short ones mixed, as they came
            rows = slice(at, at + len(texts[number]))
            symbols[rows, lane], numbers[rows, lane], begins[at, lane] = texts[number], number, True
            at = rows.stop
    for at in range(0, len(symbols), steps):
        used, rows = np.count_nonzero(ends > at), slice(at, at + steps)
        yield symbols[rows, :used], begins[rows, :used], numbers[rows, :used]


def train(network: Network, groups: Iterable[list[np.ndarray]], lanes: int = 64, rate: float = 0.01) -> int:
    """One pass of Adam steps over groups of texts; changes the network's weights and returns the number of symbols seen."""
    weights = network.weights
    first = {name: np.zeros_like(weights[name]) for name in _NAMES}
    second = {name: np.zeros_like(weights[name]) for name in _NAMES}
    step = seen = 0
    for texts in groups:
        state = np.zeros((lanes, HIDDEN), np.float32)
        for symbols, begins, numbers in blocks(texts, lanes):
            real = numbers >= 0
            grad, state, _ = network.gradients(symbols, begins, real, state[: symbols.shape[1]])
            places = np.count_nonzero(real)
            step, seen = step + 1, seen + places
            part = places / (lanes * WINDOW)  # blocks of few texts, when most lanes are through, count for little
            for name in _NAMES:
                g, mean, square = grad[name], first[name], second[name]
                g *= np.float32(1 / places)
                mean *= np.float32(0.9)
                mean += g
                g *= g
                square *= np.float32(0.99)
                square += g
                np.sqrt(square, out=g)
                g += np.float32(1e-5)
                np.divide(mean, g, out=g)
                g *= np.float32(part * rate * np.sqrt(1 - 0.99**step) / (1 - 0.9**step))
                weights[name] -= g
            for name in ("out", "member"):
                np.clip(weights[name], -LARGEST, LARGEST, out=weights[name])
    return seen
