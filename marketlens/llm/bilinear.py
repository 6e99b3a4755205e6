"""A log-bilinear model of the next unit in a sequence, trained by noise contrast."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

CONTEXT, DIMENSIONS = 3, 32
NOISE, BATCH, RATE = 64, 1024, 0.06


class Parameters(NamedTuple):
    """Vectors of a unit as context and as target, a matrix per context position, biases."""

    context: np.ndarray
    position: np.ndarray
    target: np.ndarray
    bias: np.ndarray

    def flat(self) -> np.ndarray:
        return np.concatenate([p.ravel() for p in self])

    def like(self, flat: np.ndarray) -> Parameters:
        """The same shapes filled from :meth:`flat`."""
        ends = np.cumsum([p.size for p in self])[:-1]
        return Parameters(*(part.reshape(p.shape).astype(np.float32) for part, p in zip(np.split(flat, ends), self, strict=True)))


def start(unit_shares: np.ndarray) -> Parameters:
    """Parameters that predict each unit by its share alone."""
    draw = np.random.default_rng(11)
    small = lambda *shape: draw.normal(0, 0.1, shape).astype(np.float32)
    position = np.stack([np.eye(DIMENSIONS, dtype=np.float32) * 0.5] * CONTEXT)
    units = len(unit_shares)
    return Parameters(small(units, DIMENSIONS), position, small(units, DIMENSIONS), np.log(unit_shares).astype(np.float32))


def windows(sequences: list[np.ndarray], boundary: int) -> tuple[np.ndarray, np.ndarray]:
    """All units of the sequences, and the units before each (nearest first).

    Sequences begin after a run of ``boundary``.
    """
    pad = np.full(CONTEXT, boundary)
    joined = np.concatenate([part for sequence in sequences for part in (pad, sequence)])
    real = np.ones(len(joined), bool)
    first = np.cumsum([len(s) + CONTEXT for s in sequences]) - [len(s) + CONTEXT for s in sequences]
    for i in range(CONTEXT):
        real[first + i] = False
    at = np.flatnonzero(real)
    return joined[at], np.stack([joined[at - 1 - j] for j in range(CONTEXT)])


def gathered(units: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """The sum of the rows of each unit; rows are used again when there are more units."""
    order = np.argsort(units.astype(np.uint16), kind="stable")  # so short that it is a radix sort
    ordered = units[order]
    first = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
    out = np.zeros((size, rows.shape[1]), np.float32)
    out[ordered[first]] = np.add.reduceat(rows.take(order, axis=0, mode="wrap"), first)
    return out


def train(parameters: Parameters, batches: Iterator[tuple[np.ndarray, np.ndarray]], unit_shares: np.ndarray) -> Parameters:
    """One pass of noise-contrastive estimation over (units, contexts)."""
    context, position, target, bias = (p.copy() for p in parameters)
    steps = [np.full(p.shape, 1e-2, np.float32) for p in parameters]
    draw = np.random.default_rng(5)
    expected = np.log(NOISE * unit_shares).astype(np.float32)
    size, below = len(unit_shares), np.cumsum(unit_shares)
    table = size * np.arange(CONTEXT)[:, None]

    def descend(weights: np.ndarray, gradient: np.ndarray, seen: np.ndarray) -> None:
        seen += gradient**2
        weights += RATE * gradient / np.sqrt(seen)

    def doubt(score: np.ndarray, n: int) -> np.ndarray:
        """The logistic function of the negative scores, divided by n; in place."""
        score += np.float32(np.log(n))
        np.exp(score, out=score)
        score += np.float32(n)
        return np.reciprocal(score, out=score)

    for all_units, all_before in batches:
        order = draw.permutation(len(all_units))
        for i in range(0, len(order), BATCH):
            part = order[i : i + BATCH]
            units, before = all_units.take(part), all_before.take(part, axis=1) + table
            noise = np.searchsorted(below, draw.random(NOISE)).clip(max=size - 1)
            # Units are few, so the matrices meet their vectors, not those of every word.
            moved = (context @ position).reshape(-1, DIMENSIONS)
            hidden = moved.take(before[0], axis=0)
            for j in range(1, CONTEXT):
                hidden += moved.take(before[j], axis=0)
            real, false, offset = target.take(units, axis=0), target.take(noise, axis=0), expected - bias
            with np.errstate(over="ignore"):  # gives 0, as it should
                up = doubt(np.einsum("bd,bd->b", hidden, real) - offset.take(units), len(units))
                down = doubt(hidden @ -false.T + offset.take(noise), len(units))
            real *= up[:, None]
            of_hidden = real - down @ false
            both = np.concatenate([units, noise])
            of_target = gathered(both, np.concatenate([up[:, None] * hidden, -(down.T @ hidden)]), size)
            of_bias = np.bincount(both, np.concatenate([up, -down.sum(axis=0)]), size).astype(np.float32)
            of_moved = gathered(before.ravel(), of_hidden, CONTEXT * size).reshape(CONTEXT, size, DIMENSIONS)
            of_context = (of_moved @ position.transpose(0, 2, 1)).sum(axis=0)
            of_position = context.T @ of_moved
            for weights, gradient, seen in zip(
                (context, position, target, bias), (of_context, of_position, of_target, of_bias), steps, strict=True
            ):
                descend(weights, gradient, seen)
    return Parameters(context, position, target, bias)


def log_probabilities(parameters: Parameters, units: np.ndarray, before: np.ndarray, block: int = 512) -> np.ndarray:
    """Normalised natural log-probability of each unit after its context."""
    tables = [parameters.context @ matrix for matrix in parameters.position]
    target = np.ascontiguousarray(parameters.target.T)
    length = lambda vectors: float(np.linalg.norm(vectors, axis=1).max())
    highest = sum(map(length, tables)) * length(parameters.target) + float(np.abs(parameters.bias).max())
    out = np.empty(len(units))
    rows = np.arange(block)
    for i in range(0, len(units), block):
        part = slice(i, i + block)
        hidden = tables[0].take(before[0, part], axis=0)
        for j in range(1, len(tables)):
            hidden += tables[j].take(before[j, part], axis=0)
        scores = hidden @ target
        scores += parameters.bias
        if highest > 80:  # only then could an exponential overflow
            scores -= scores.max(axis=1, keepdims=True)
        chosen = scores[rows[: len(scores)], units[part]]
        np.exp(scores, out=scores)
        out[part] = chosen - np.log(scores @ np.ones(scores.shape[1], np.float32))
    return out
