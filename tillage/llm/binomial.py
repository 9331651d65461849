"""Exact one-sided confidence bounds for a binomial proportion."""

from __future__ import annotations

import math

import numpy as np

_BISECTION_STEPS = 50


def clopper_pearson_upper_bound(events: int, trials: int, alpha: float) -> float:
    """Return the Clopper-Pearson upper bound: the highest rate at which ``P(X <= events)`` is at least ``alpha``."""
    if events >= trials:
        return 1.0
    # Truncate the sum: tail terms decay so quickly that lower counts are negligible in double precision.
    counts = np.arange(max(0, events - 40 * math.isqrt(events) - 40), events + 1)
    log_binom = np.array(
        [
            math.lgamma(trials + 1) - math.lgamma(n + 1) - math.lgamma(trials - n + 1)
            for n in counts
        ]
    )
    low, high = events / trials, 1.0
    for _ in range(_BISECTION_STEPS):
        rate = (low + high) / 2
        if rate == 1.0:
            break
        tail_prob = np.exp(
            log_binom + counts * math.log(rate) + (trials - counts) * math.log1p(-rate)
        ).sum()
        low, high = (rate, high) if tail_prob > alpha else (low, rate)
    return high
