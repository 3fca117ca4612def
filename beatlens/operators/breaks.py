"""Split a series into runs of constant level at the least cost.

The cost of a split is the squared deviation of the values from their run's mean,
plus a penalty for every break. The cheapest split is found exactly, from the end of
the series to its beginning: the best split of what starts at ``s`` is a first run and
the best split of the rest. A place that can't end the run from ``s`` any more can't
end one from earlier places either and is dropped, so long series take about linear time.
"""

from __future__ import annotations

import numpy as np

# Costs that differ by less, as a share of the unsplit series' cost, are equal.
EQUAL = 1e-9


def level_breaks(values: np.ndarray, penalty: float) -> list[int]:
    """Positions where new runs begin. ``penalty`` is a share of the cost without breaks.

    Of equal costs fewer breaks win, then the earlier first break that differs.
    """
    n = len(values)
    if not n or values.min() == values.max():
        return []
    values = values.astype(np.int64)
    values = values - round(float(values.mean()))  # small numbers keep the sums exact
    sums = np.concatenate([[0], np.cumsum(values)])
    squares = np.concatenate([[0], np.cumsum(values * values)])
    cost = lambda s, t: squares[t] - squares[s] - (sums[t] - sums[s]).astype(float) ** 2 / (t - s)
    whole = float(cost(0, np.array([n]))[0])
    penalty, equal = penalty * whole, EQUAL * whole
    rest = np.zeros(n + 1)  # cost from a place on, with the break before it
    breaks = np.zeros(n + 1, np.int64)
    end_of = np.zeros(n, np.int64)
    ends = np.array([n])
    for s in range(n - 1, -1, -1):
        total = cost(s, ends) + rest[ends]
        tied = np.flatnonzero(total < total.min() + equal)
        best = tied[np.lexsort((ends[tied], breaks[ends[tied]]))[0]]
        end_of[s], rest[s], breaks[s] = ends[best], total[best] + penalty, breaks[ends[best]] + 1
        ends = np.append(ends[total <= rest[s] + equal], s)
    found, at = [], int(end_of[0])
    while at < n:
        found.append(at)
        at = int(end_of[at])
    return found
