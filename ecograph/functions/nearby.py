"""Which species of one region have a record near the region's places, with numpy inside a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from ecograph.functions.geo import EARTH_RADIUS_M

# Distances that are held in memory at once.
BLOCK = 500_000


def metres(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    """Earth-centred coordinates, one row for each of x, y and z."""
    phi, lmb = np.radians(lat), np.radians(lon)
    return EARTH_RADIUS_M * np.stack([np.cos(phi) * np.cos(lmb), np.cos(phi) * np.sin(lmb), np.sin(phi)])


def _ground_m(lat1, lon1, lat2, lon2) -> np.ndarray:
    p1, p2 = np.radians(lat1), np.radians(lat2)
    a = np.sin((p2 - p1) / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin(np.radians(lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(np.minimum(1.0, a)))


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``start``, ``start`` + 1, ... for each start, ``count`` numbers each, one after another."""
    ends = np.cumsum(counts)
    return np.repeat(starts - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)


def _blocks(work: np.ndarray) -> list[slice]:
    """Consecutive slices of items whose ``work`` together is about BLOCK, or one item with more."""
    cuts = np.flatnonzero(np.diff((np.cumsum(work) - 1) // BLOCK)) + 1
    return [slice(a, b) for a, b in zip([0, *cuts], [*cuts, len(work)]) if b > a]


def _records_around(low: np.ndarray, high: np.ndarray, found: np.ndarray, side: float) -> tuple[np.ndarray, ...]:
    """The order of records in cells of ``side``, and where in it those lie that may be in a cube's box.

    Boxes go from ``low`` to ``high``. Each gets some stretches of the order: cube, start and length, sorted by cube.
    """
    origin = low.min(axis=1, keepdims=True)
    first, last, cell = (np.floor((v - origin) / side).astype(np.int64) for v in (low, high, found))
    _, deep, wide = extent = last.max(axis=1) + 1
    inside = np.flatnonzero(((cell >= 0) & (cell < extent[:, None])).all(axis=0))
    keys = (cell[0, inside] * deep + cell[1, inside]) * wide + cell[2, inside]
    order = np.argsort(keys, kind="stable")
    keys, parts = keys[order], []
    for dx in range((last[0] - first[0]).max() + 1):
        for dy in range((last[1] - first[1]).max() + 1):
            cubes = np.flatnonzero((first[0] + dx <= last[0]) & (first[1] + dy <= last[1]))
            row = ((first[0, cubes] + dx) * deep + first[1, cubes] + dy) * wide
            start = np.searchsorted(keys, row + first[2, cubes])
            parts.append((cubes, start, np.searchsorted(keys, row + last[2, cubes], side="right") - start))
    cubes, start, count = (np.concatenate(p) for p in zip(*parts))
    by_cube = np.argsort(cubes, kind="stable")
    by_cube = by_cube[count[by_cube] > 0]
    return inside[order], cubes[by_cube], start[by_cube], count[by_cube]


def species_by_cube(places: np.ndarray, cubes: np.ndarray, records: np.ndarray, species: np.ndarray, n_species: int,
                    radius_m: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """The species near all places of a small cube as (cube, species) pairs, and the other near ones as (place, species) pairs.

    ``places`` and ``records`` have a row of latitudes and one of longitudes, ``cubes`` numbers the places' cubes from 0 and
    ``species`` the records' species. Records certainly near the whole cube settle their species at once. The rest is
    tested place by place, only for species that are still open. The straight line decides, and at the border the exact
    distance. Many cubes are handled together, and each cube and place comes in one of the results only.
    """
    at, found = metres(*places), metres(*records)
    chord = 2 * EARTH_RADIUS_M * np.sin(radius_m / (2 * EARTH_RADIUS_M))
    sure, possible, reach = (chord - 0.01) ** 2, (chord + 0.01) ** 2, chord + 0.01
    members = np.argsort(cubes, kind="stable")
    sizes = np.bincount(cubes)
    starts = np.cumsum(sizes) - sizes
    low, high = (f.reduceat(at[:, members], starts, axis=1) for f in (np.minimum, np.maximum))
    order, of, start, count = _records_around(low - reach, high + reach, found, reach)
    work = np.bincount(of, weights=count, minlength=len(sizes)).astype(np.int64)
    for some in _blocks(work):
        part = slice(*np.searchsorted(of, [some.start, some.stop]))
        cube, record = np.repeat(of[part], count[part]), order[_ranges(start[part], count[part])]
        least, most = np.zeros(len(cube)), np.zeros(len(cube))
        for axis in range(3):
            below, above = low[axis, cube] - found[axis, record], found[axis, record] - high[axis, cube]
            least += np.maximum(np.maximum(below, above), 0) ** 2
            most += np.maximum(np.abs(below), np.abs(above)) ** 2
        shared = np.unique(cube[most <= sure] * n_species + species[record[most <= sure]])
        still_open = np.flatnonzero(least <= possible)
        still_open = still_open[~np.isin(cube[still_open] * n_species + species[record[still_open]], shared)]
        cube, record = cube[still_open], record[still_open]
        pairs = [np.empty(0, np.int64)]
        for few in _blocks(sizes[cube]):
            p, r = members[_ranges(starts[cube[few]], sizes[cube[few]])], np.repeat(record[few], sizes[cube[few]])
            line = sum((at[axis, p] - found[axis, r]) ** 2 for axis in range(3))
            near = line <= sure
            border = np.flatnonzero((line <= possible) & ~near)
            near[border] = _ground_m(*places[:, p[border]], *records[:, r[border]]) <= radius_m
            pairs.append(np.unique(p[near] * n_species + species[r[near]]))
        pairs = np.unique(np.concatenate(pairs))
        yield *np.divmod(shared, n_species), *np.divmod(pairs, n_species)
