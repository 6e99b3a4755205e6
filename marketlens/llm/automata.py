"""Probabilistic automata inferred from example strings.

The examples form a prefix tree whose states carry counts.  States whose
continuations can't be told apart statistically are merged, so what varies
freely becomes a loop and what is fixed, such as a prefix or a length, stays a
path.  Letters and digits lead to the same state, whose counts tell them apart:
random strings of one format then share a path instead of having one each.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np

SYMBOLS = 128
# Where a symbol leads: letters and digits count as one.
_STEP = [0 if chr(symbol).isalnum() else symbol for symbol in range(SYMBOLS)]


class _State:
    __slots__ = ("count", "ends", "next", "passed")

    def __init__(self):
        self.count = self.ends = 0
        self.next: dict[int, _State] = {}
        self.passed: dict[int, int] = {}


def _prefix_tree(examples: list[bytes], whole: bool) -> _State:
    root = _State()
    for example in examples:
        state = root
        state.count += 1
        for symbol in example:
            state.passed[symbol] = state.passed.get(symbol, 0) + 1
            state = state.next.setdefault(_STEP[symbol], _State())
            state.count += 1
        state.ends += whole
    return root


def _compatible(a: _State, b: _State, bound: float) -> bool:
    """Whether the tree under ``b`` continues like ``a``, by Hoeffding's bound."""
    pairs = [(a, b)]
    while pairs:
        a, b = pairs.pop()
        limit = bound * (a.count**-0.5 + b.count**-0.5)
        if abs(a.ends / a.count - b.ends / b.count) > limit:
            return False
        for symbol in a.passed.keys() | b.passed.keys():
            if abs(a.passed.get(symbol, 0) / a.count - b.passed.get(symbol, 0) / b.count) > limit:
                return False
        pairs.extend((a.next[step], child) for step, child in b.next.items() if step in a.next)
    return True


def _fold(a: _State, b: _State) -> None:
    """Adds the tree under ``b`` to ``a``."""
    pairs = [(a, b)]
    while pairs:
        a, b = pairs.pop()
        a.count += b.count
        a.ends += b.ends
        for symbol, n in b.passed.items():
            a.passed[symbol] = a.passed.get(symbol, 0) + n
        for step, child in b.next.items():
            if step in a.next:
                pairs.append((a.next[step], child))
            else:
                a.next[step] = child


class Automaton:
    """States with log-probabilities of each next ASCII symbol and of the end.

    Examples that aren't ``whole`` are starts of longer strings: their ends tell
    nothing, and any string may end anywhere at no cost.
    """

    def __init__(self, examples: list[bytes], alpha: float = 0.01, whole: bool = True):
        bound = math.sqrt(0.5 * math.log(2 / alpha))
        states = [_prefix_tree(examples, whole)]
        kept = {id(states[0])}
        while True:
            fringe = [(s, step) for s in states for step, child in s.next.items() if id(child) not in kept]
            if not fringe:
                break
            parent, step = max(fringe, key=lambda edge: edge[0].next[edge[1]].count)
            child = parent.next[step]
            twin = next((s for s in states if _compatible(s, child, bound)), None)
            if twin is None:
                states.append(child)
                kept.add(id(child))
            else:
                parent.next[step] = twin
                _fold(twin, child)
        number = {id(s): i for i, s in enumerate(states)}
        self.next = np.zeros((len(states), SYMBOLS), np.int32)
        self.log_next = np.full((len(states), SYMBOLS), -np.inf)
        self.log_end = np.full(len(states), -np.inf if whole else 0.0)
        for i, s in enumerate(states):
            for symbol, n in s.passed.items():
                self.next[i, symbol] = number[id(s.next[_STEP[symbol]])]
                self.log_next[i, symbol] = math.log(n / s.count)
            if s.ends:
                self.log_end[i] = math.log(s.ends / s.count)

    def score(self, texts: list[bytes], unseen: float = -math.inf) -> np.ndarray:
        """Log-likelihood of each string; ``unseen`` for a symbol or end that no
        example had in its place (then the automaton starts over)."""
        data = np.frombuffer(b"".join(texts), np.uint8)
        length = np.array([len(text) for text in texts], np.int64)
        start = np.cumsum(length) - length
        total, state = np.zeros(len(texts)), np.zeros(len(texts), np.int64)
        live, i = np.arange(len(texts)), 0
        while len(live):
            ended = length[live] == i
            if ended.any():
                done = live[ended]
                total[done] += np.maximum(self.log_end[state[done]], unseen)
                live = live[~ended]
            symbol = data[start[live] + i]
            total[live] += np.maximum(self.log_next[state[live], symbol], unseen)
            state[live] = self.next[state[live], symbol]
            live = live[total[live] > -np.inf]
            i += 1
        return total

    def accepted(
        self, data: np.ndarray, start: np.ndarray, stop: np.ndarray, may_end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All strings from a start to a place where one may end, at most its stop:
        start, end and log-likelihood of those that the automaton can make."""
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        at, state, total = start, np.zeros(len(start), np.int64), np.zeros(len(start))
        while len(at):
            ends = may_end[at] & (self.log_end[state] > -np.inf)
            found.append((start[ends], at[ends], total[ends] + self.log_end[state[ends]]))
            live = at < stop
            start, stop, at, state, total = (x[live] for x in (start, stop, at, state, total))
            symbol = data[at]
            total = total + self.log_next[state, symbol]
            state = self.next[state, symbol]
            at = at + 1
            live = total > -np.inf
            start, stop, at, state, total = (x[live] for x in (start, stop, at, state, total))
        return tuple(map(np.concatenate, zip(*found, strict=True)))


def likeliest(
    data: bytes, starts: np.ndarray, ends: np.ndarray, own: Automaton, other: Automaton | None, unseen: float, least: int
) -> Iterator[tuple[int, int, float]]:
    """Strings of ``data`` that ``own`` can make: start, end and how much likelier than under ``other``.

    One pass: strings that have led to the same state go on alike, so only the one that
    is likeliest so far is followed.  Time grows with the length of the data, however many starts and ends it has.
    """
    step, gain, end_gain = own.next.tolist(), own.log_next.tolist(), own.log_end.tolist()
    if other:
        other_step, other_end = other.next.tolist(), np.maximum(other.log_end, unseen).tolist()
        loss = np.maximum(other.log_next, unseen).tolist()
    else:
        other_step, other_end, loss = [[0] * SYMBOLS], [-math.inf], [[0.0] * SYMBOLS]
    begins, stops = starts.tolist(), ends.tolist()
    active: dict[int, tuple[float, int, int]] = {}  # by state: how much likelier, start, state of the other
    for i, symbol in enumerate([*data, None]):
        if stops[i]:
            for a, (score, first, b) in active.items():
                if end_gain[a] > -math.inf and i - first >= least:
                    yield first, i, score + end_gain[a] - other_end[b]
        if symbol is None:
            return
        if begins[i] and (0 not in active or active[0][0] < 0):
            active[0] = 0.0, i, 0
        following: dict[int, tuple[float, int, int]] = {}
        for a, (score, first, b) in active.items():
            score += gain[a][symbol] - loss[b][symbol]
            state = step[a][symbol]
            if score > -math.inf and (state not in following or following[state][0] < score):
                following[state] = score, first, other_step[b][symbol]
        active = following
