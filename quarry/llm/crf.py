"""A linear-chain conditional random field with two labels over named features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class ChainModel:
    """Weight of label 1 over label 0 per feature, and the weights of label changes ``steps[from][to]``."""

    weights: dict[str, float]
    steps: tuple[tuple[float, float], tuple[float, float]]

    def decode(self, scores: Sequence[float]) -> list[int]:
        """The likeliest label sequence (Viterbi) for blocks whose features sum to ``scores``; ties go to 0."""
        (stay0, to1), (to0, stay1) = self.steps
        zero = one = 0.0
        back: list[tuple[int, int]] = []
        for n, score in enumerate(scores):
            from0, from1 = int(n and one + to0 > zero + stay0), int(n and one + stay1 > zero + to1)
            if n:
                zero, one = (one + to0 if from0 else zero + stay0), (one + stay1 if from1 else zero + to1)
            one += score
            back.append((from0, from1))
        label, labels = int(one > zero), []
        for choice in reversed(back):
            labels.append(label)
            label = choice[label]
        return labels[::-1]


def fit_chain(chains: Sequence[tuple[Sequence[Sequence[str]], Sequence[int]]], rounds: int = 150) -> ChainModel:
    """Maximise the regularised conditional likelihood of labelled chains of (features per block, labels)."""
    names = sorted({f for features, _ in chains for block in features for f in block})
    number = {f: n for n, f in enumerate(names)}
    count, longest = len(chains), max(len(labels) for _, labels in chains)
    block_of, feature_of = [], []
    gold = np.zeros((count, longest), dtype=int)
    inside = np.zeros((count, longest), dtype=bool)
    for c, (features, labels) in enumerate(chains):
        gold[c, : len(labels)], inside[c, : len(labels)] = labels, True
        for b, block in enumerate(features):
            block_of += [c * longest + b] * len(block)
            feature_of += [number[f] for f in block]
    at, feature = np.array(block_of), np.array(feature_of)
    pairs = inside[:, 1:]
    seen = np.zeros((2, 2))
    np.add.at(seen, (gold[:, :-1][pairs], gold[:, 1:][pairs]), 1)

    values = np.zeros(len(names) + 4)
    momentum, scale = np.zeros_like(values), np.zeros_like(values)
    for r in range(1, rounds + 1):
        steps = values[-4:].reshape(2, 2)
        unary = np.zeros((count, longest, 2))
        unary[:, :, 1] = np.bincount(at, values[feature], count * longest).reshape(count, longest)
        ahead, behind = unary.copy(), np.zeros_like(unary)
        for t in range(1, longest):
            ahead[:, t] += np.logaddexp.reduce(ahead[:, t - 1, :, None] + steps, axis=1)
        for t in range(longest - 2, -1, -1):
            later = np.logaddexp.reduce(steps + (unary[:, t + 1] + behind[:, t + 1])[:, None, :], axis=2)
            behind[:, t] = np.where(inside[:, t + 1, None], later, 0)
        total = np.logaddexp.reduce(ahead + behind, axis=2)
        one = np.exp((ahead + behind)[:, :, 1] - total)
        both = ahead[:, :-1, :, None] + steps + (unary + behind)[:, 1:, None, :] - total[:, 1:, None, None]
        expected = np.exp(both[pairs]).sum(axis=0)
        miss = np.where(inside, one - gold, 0).ravel()
        slope = np.append(np.bincount(feature, miss[at], len(names)), (expected - seen).ravel()) + 0.1 * values
        momentum = 0.9 * momentum + 0.1 * slope
        scale = 0.99 * scale + 0.01 * slope**2
        values -= 0.1 * (momentum / (1 - 0.9**r)) / (np.sqrt(scale / (1 - 0.99**r)) + 1e-8)
    steps = tuple(tuple(row) for row in values[-4:].reshape(2, 2).tolist())
    return ChainModel(dict(zip(names, values[:-4].tolist())), steps)
