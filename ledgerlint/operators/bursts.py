"""Telling a burst of failures from chance."""

from __future__ import annotations

import math


def chance_of_as_many(trials: int, hits: int, probability: float) -> float:
    """How likely ``hits`` or more of independent trials succeed, each with ``probability``.

    For no more hits than expected the chance is at least one half, and 1 is returned.
    """
    if hits <= trials * probability:
        return 1.0
    log_term = (
        math.lgamma(trials + 1)
        - math.lgamma(hits + 1)
        - math.lgamma(trials - hits + 1)
        + hits * math.log(probability)
        + (trials - hits) * math.log1p(-probability)
    )
    term = total = 1.0
    for k in range(hits, trials):  # each further term is smaller than the one before
        term *= (trials - k) / (k + 1) * probability / (1 - probability)
        total += term
        if term < total * 1e-17:
            break
    return math.exp(log_term) * total
