"""Tiles of space that hold about equally many points each, and searches inside them.

Points lie on the Earth's surface and are given along three axes, in km from
its centre. A cube around the Earth is cut into eight as long as it holds many
points; what is left are the tiles. So a dense city has many small tiles, and
a search in one of them never meets more than a few thousand points.
"""

from __future__ import annotations

import numpy as np

from logis.operators.nearby import EARTH_KM

#: Half the edge of the whole cube, and how often it can be cut; the smallest tiles are 12 m wide.
HALF_KM = 6400.0
DEPTH = 20
EIGHT = np.stack([np.arange(8) >> 2, np.arange(8) >> 1 & 1, np.arange(8) & 1], axis=1)
#: Distances measured in one step at most.
MEASURED = 1 << 20


def _codes(cubes: np.ndarray) -> np.ndarray:
    """One number per cube (three whole numbers), such that the parts of a larger cube follow each other."""
    spread = cubes.astype(np.int64)
    for shift, mask in ((32, 0x1F00000000FFFF), (16, 0x1F0000FF0000FF), (8, 0x100F00F00F00F00F), (4, 0x10C30C30C30C30C3), (2, 0x1249249249249249)):
        spread = (spread | spread << shift) & mask
    return spread[..., 0] << 2 | spread[..., 1] << 1 | spread[..., 2]


def _smallest(places: np.ndarray) -> np.ndarray:
    return _codes(np.floor((places + HALF_KM) * ((1 << DEPTH) / (2 * HALF_KM))))


class Tiles:
    """Tiles with at most `most` of the given places in each, numbered along their codes."""

    def __init__(self, places: np.ndarray, most: int) -> None:
        codes = np.sort(_smallest(places))
        cubes, corners, found = np.zeros(1, np.int64), np.zeros((1, 3)), []
        for level in range(DEPTH + 1):
            size, edge = 3 * (DEPTH - level), 2 * HALF_KM / (1 << level)
            inside = np.searchsorted(codes, (cubes + 1) << size) - np.searchsorted(codes, cubes << size)
            cut = (inside > most) & (level < DEPTH)
            found.append((cubes[~cut] << size, corners[~cut] * edge - HALF_KM, np.full((~cut).sum(), edge)))
            cubes = ((cubes[cut] << 3)[:, None] + np.arange(8)).ravel()
            corners = (corners[cut][:, None] * 2 + EIGHT).reshape(-1, 3)
        starts, low, edges = map(np.concatenate, zip(*found))
        order = np.argsort(starts)
        self.starts, self.low, self.high = starts[order], low[order], (low + edges[:, None])[order]
        # Tiles wholly inside the Earth or above it are empty.
        nearest, farthest = np.maximum(0, np.maximum(self.low, -self.high)), np.maximum(abs(self.low), abs(self.high))
        self.surface = ((nearest**2).sum(axis=1) <= (EARTH_KM + 0.001) ** 2) & ((farthest**2).sum(axis=1) >= (EARTH_KM - 0.001) ** 2)

    def of(self, places: np.ndarray) -> np.ndarray:
        """The tile of each place."""
        return np.searchsorted(self.starts, _smallest(places), "right") - 1

    def around(self, places: np.ndarray, far: np.ndarray) -> list[np.ndarray]:
        """For each place the other tiles at a squared distance of at most `far`, the nearest first."""
        reach = np.sqrt(far) * (1 + 1e-9) + 1e-9
        # Cubes as wide as the ball around the place: it touches two a direction at most.
        level = np.clip(np.floor(np.log2(HALF_KM / reach)), 0, DEPTH).astype(np.int64)
        corner = np.floor((places - reach[:, None] + HALF_KM) * ((1 << level) / (2 * HALF_KM))[:, None])
        cubes = np.clip(corner[:, None] + EIGHT, 0, ((1 << level) - 1)[:, None, None])
        size = (3 * (DEPTH - level))[:, None]
        codes = _codes(cubes)
        first = np.searchsorted(self.starts, codes << size, "right").ravel() - 1
        n = np.searchsorted(self.starts, ((codes + 1) << size) - 1, "right").ravel() - first
        row = np.repeat(np.arange(len(n)) // 8, n)
        tile = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
        gap = (np.maximum(0, np.maximum(self.low[tile] - places[row], places[row] - self.high[tile])) ** 2).sum(axis=1)
        kept = self.surface[tile] & (tile != self.of(places)[row]) & (gap <= reach[row] ** 2)
        row, tile, gap = row[kept], tile[kept], gap[kept]
        order = np.lexsort((tile, gap, row))
        row, tile = row[order], tile[order]
        once = np.r_[True, (row[1:] != row[:-1]) | (tile[1:] != tile[:-1])][: len(row)]
        return np.split(tile[once], np.searchsorted(row[once], np.arange(1, len(places))))


def nearest_before(
    places: np.ndarray, day: np.ndarray, group: np.ndarray, far: np.ndarray,
    others: np.ndarray, other_day: np.ndarray, other_group: np.ndarray, days: int, most: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Up to `most` nearest others of each place that are 1 to `days` days older and of another group.

    Returns row, other row and squared distance, for distances of at most
    `far`. At equal distance the later day goes first, then the smaller row.
    """
    latest = np.argsort(-other_day, kind="stable")
    others, other_day, other_group = others[latest], other_day[latest], other_group[latest]
    asked, found, at = np.argsort(-day, kind="stable"), [], 0
    while at < len(asked):
        rows = asked[at : at + 128]
        first = np.searchsorted(-other_day, 1 - day[rows[0]])
        width = np.searchsorted(-other_day, days - day[rows[-1]], "right") - first
        rows = rows[: max(1, MEASURED // max(1, width))]
        at += len(rows)
        if width <= 0:
            continue
        span = slice(first, first + width)
        square = sum((places[rows, axis, None] - others[None, span, axis]) ** 2 for axis in range(3))
        ago = day[rows, None] - other_day[None, span]
        square[(ago < 1) | (ago > days) | (group[rows, None] == other_group[None, span]) | (square > far[rows, None])] = np.inf
        last = np.partition(square, most - 1, axis=1)[:, most - 1 : most] if width > most else np.inf
        row, other = np.nonzero((square <= last) & (square < np.inf))
        order = np.lexsort((square[row, other], row))
        row, other = row[order], other[order]
        kept = np.arange(len(row)) - np.searchsorted(row, row) < most
        row, other = row[kept], other[kept]
        found.append((rows[row], latest[first + other], square[row, other]))
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    return tuple(map(np.concatenate, zip(*found)))
