"""A linear-chain conditional random field with two labels, trained and decoded with numpy."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Chain(NamedTuple):
    """Label 1's weight per feature (label 0 has none), and the score of each step between labels."""

    weights: np.ndarray
    steps: np.ndarray


def train(features: np.ndarray, mask: np.ndarray, labels: np.ndarray, rounds: int = 300, decay: float = 1e-3) -> Chain:
    """Fit by gradient ascent on the conditional likelihood.

    ``features`` is (sequences, places, features); ``mask`` marks the places that
    exist, from the left, and ``labels`` holds their 0 or 1.
    """
    n, length, k = features.shape
    total = max(1.0, mask.sum())
    theta, square = np.zeros(k + 4), np.full(k + 4, 1e-8)
    y = np.stack([1 - labels, labels], axis=2) * mask[:, :, None]
    pairs = mask[:, 1:] & mask[:, :-1]
    seen = np.concatenate([(features * y[:, :, 1:]).sum((0, 1)),
                           np.einsum("nta,ntb->ab", y[:, :-1] * pairs[:, :, None], y[:, 1:].astype(float)).ravel()])
    for _ in range(rounds):
        steps = theta[k:].reshape(2, 2)
        scores = np.zeros((n, length, 2))
        scores[:, :, 1] = features @ theta[:k]
        ahead, back = np.zeros_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for t in range(1, length):
            ahead[:, t] = scores[:, t] + np.logaddexp(*(ahead[:, t - 1, a, None] + steps[a] for a in (0, 1)))
            ahead[:, t] = np.where(mask[:, t, None], ahead[:, t], ahead[:, t - 1])
        for t in range(length - 2, -1, -1):
            after = scores[:, t + 1] + back[:, t + 1]
            back[:, t] = np.logaddexp(*(after[:, b, None] + steps[:, b] for b in (0, 1)))
            back[:, t] = np.where(mask[:, t + 1, None], back[:, t], 0)
        norm = np.logaddexp(ahead[:, -1, 0], ahead[:, -1, 1])[:, None, None]
        one = np.exp(ahead + back - norm) * mask[:, :, None]
        two = np.exp(ahead[:, :-1, :, None] + steps + (scores + back)[:, 1:, None, :] - norm[..., None])
        expected = np.concatenate([(features * one[:, :, 1:]).sum((0, 1)), (two * pairs[..., None, None]).sum((0, 1)).ravel()])
        gradient = (seen - expected) / total - decay * theta
        square += gradient ** 2
        theta += 0.3 * gradient / np.sqrt(square)
    return Chain(theta[:k], theta[k:].reshape(2, 2))


def decode(chain: Chain, features: np.ndarray) -> np.ndarray:
    """The likeliest labels of one sequence (Viterbi)."""
    (s00, s01), (s10, s11) = chain.steps.tolist()
    zero, one, choices = 0.0, 0.0, []
    for t, score in enumerate((features @ chain.weights).tolist()):
        if t:
            a, b, c, d = zero + s00, one + s10, zero + s01, one + s11
            choices.append((b > a, d > c))
            zero, one = max(a, b), max(c, d)
        one += score
    label = int(one > zero)
    labels = [label]
    for choice in reversed(choices):
        label = int(choice[label])
        labels.append(label)
    return np.array(labels[::-1] if len(features) else [], int)
