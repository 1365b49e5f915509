"""Finding enough links between rows that lie near each other in a sorted
array to keep every group of linked rows connected."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd


def spanning_links(
    groups: np.ndarray, matches: Callable[[np.ndarray, np.ndarray], np.ndarray], reach: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs (later, earlier) of matching rows, few but connecting.

    Rows of a group are adjacent. Every pair of a group at most ``reach``
    positions apart (all pairs, if None) is compared with ``matches``. A match
    is left out when the row's nearest matching predecessor matches the other
    row as well: the two shorter links connect the same rows. A dense group of
    m rows so gives about m links and not m * m / 2.
    """
    n = len(groups)
    nearest = np.full(n, -1)
    later_out, earlier_out = [], []
    alive = np.arange(1, n)
    distance = 1
    while len(alive) and (reach is None or distance <= reach):
        alive = alive[alive >= distance]
        alive = alive[groups[alive] == groups[alive - distance]]
        later = alive[matches(alive, alive - distance)]
        earlier = later - distance
        first = nearest[later] < 0
        between = nearest[later]
        implied = np.zeros(len(later), bool)
        implied[~first] = matches(between[~first], earlier[~first])
        nearest[later[first]] = earlier[first]
        later_out.append(later[~implied])
        earlier_out.append(earlier[~implied])
        distance += 1
    if not later_out:
        return np.empty(0, int), np.empty(0, int)
    return np.concatenate(later_out), np.concatenate(earlier_out)


def whole_groups(frames: Iterable[pd.DataFrame], by: list[str]) -> Iterator[pd.DataFrame]:
    """Regroup sorted frames so that no group of rows equal in ``by`` is cut
    in two. Holds one frame and one group at a time."""
    kept: list[pd.DataFrame] = []
    for frame in frames:
        if not len(frame):
            continue
        last = frame[by].iloc[-1]
        start = int((frame[by] != last).any(axis=1).to_numpy().nonzero()[0].max(initial=-1)) + 1
        if start or (kept and (kept[0][by].iloc[0] != last).any()):
            whole = pd.concat([*kept, frame.iloc[:start]], ignore_index=True)
            kept = []
            yield whole
        kept.append(frame.iloc[start:])
    if kept:
        yield pd.concat(kept, ignore_index=True)
