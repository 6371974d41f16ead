"""NumPy kernels that run inside tasks, on bounded-size groups partitioned and sorted by Spark.

The module is pickled by value, so executors need NumPy and Arrow but not this package.
"""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterable[pa.RecordBatch]

_CHUNK_ROWS = 50_000
# Ranges of up to this many points are checked by brute force instead of being split further.
_SHORT_RANGE_ROWS = 12
_MAX_OPEN_SEARCHES = 200_000


def label_components(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Label each ``node`` with its component (``piece``), given edges sorted by ``area``."""
    for edges in _rebatch_by_group(batches, "area"):
        endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
        nodes, node_idx = np.unique(endpoints, return_inverse=True)
        roots = _union_sets(np.arange(len(nodes)), *np.split(node_idx, 2))
        yield pa.record_batch({"node": nodes, "piece": nodes[roots]})


def count_followers(
    batches: Batches, chord: float, horizon: int
) -> Iterator[pa.RecordBatch]:
    """Yield the total weight and the earliest of each query point's strictly later neighbours.

    Query points without such neighbours are omitted.
    """
    for points in _rebatch_by_group(batches, "tile"):
        weight = points["weight"].to_numpy()
        followers = np.zeros(len(points), np.int64)
        first_idx = np.full(len(points), len(points))
        for query_idx, order, begin, end in _find_neighbour_ranges(
            points, chord, 1, horizon
        ):
            prefix_sums = np.concatenate([[0], np.cumsum(weight[order])])
            np.add.at(followers, query_idx, prefix_sums[end] - prefix_sums[begin])
            np.minimum.at(first_idx, query_idx, order[begin])
        matched_idx = np.flatnonzero(followers)
        yield from pa.table(
            {
                **{
                    name: points[name].take(matched_idx)
                    for name in ("latitude", "longitude", "time")
                },
                "followers": followers[matched_idx],
                "first_time": points["time"].take(first_idx[matched_idx]),
                "first_point": points["point"].take(first_idx[matched_idx]),
            }
        ).to_batches()


def link_points(
    batches: Batches, chord: float, horizon: int
) -> Iterator[pa.RecordBatch]:
    """Assign a component (``piece``) to each point (``node``) linked to another in its tile."""
    for points in _rebatch_by_group(batches, "tile"):
        roots = np.arange(len(points))
        for query_idx, order, begin, end in _find_neighbour_ranges(
            points, chord, 0, horizon
        ):
            # Link the query point to the first point of its range, then chain consecutive points.
            range_deltas = np.bincount(begin, minlength=len(order))
            range_deltas -= np.bincount(end - 1, minlength=len(order))
            chain_pos = np.flatnonzero(np.cumsum(range_deltas))
            roots = _union_sets(
                roots,
                np.concatenate([query_idx, order[chain_pos]]),
                np.concatenate([order[begin], order[chain_pos + 1]]),
            )
        is_linked = np.bincount(roots)[roots] > 1
        ids = points["point"].to_numpy()
        yield pa.record_batch({"node": ids[is_linked], "piece": ids[roots[is_linked]]})


def _rebatch_by_group(batches: Batches, key: str) -> Iterator[pa.Table]:
    """Combine batches sorted by ``key`` into tables without splitting any group."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        keys = batch[key].to_numpy()
        split = (
            np.searchsorted(keys, keys[-1])
            if buffered_rows + len(keys) >= _CHUNK_ROWS
            else 0
        )
        if split:
            yield pa.Table.from_batches([*buffer, batch[:split]])
            buffer, buffered_rows = [], 0
        buffer.append(batch[split:])
        buffered_rows += len(keys) - split
    if buffered_rows:
        yield pa.Table.from_batches(buffer)


def _union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Apply union-find to edges ``a``-``b``. ``roots`` maps each index to the lowest in its set."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


class _Boxes:
    """One level of a k-d tree: points sorted by box and then time, with each box's bounds."""

    def __init__(
        self, order: np.ndarray, box: np.ndarray, xyz: np.ndarray, tick: np.ndarray
    ):
        self.order = order
        self.box = box
        self.xyz = xyz
        self.tick = tick
        self.stride = len(tick) + 1
        self.keys = box * self.stride + tick[order]
        starts = np.flatnonzero(np.diff(box, prepend=-1))
        self.low = np.minimum.reduceat(xyz[order], starts)
        self.high = np.maximum.reduceat(xyz[order], starts)
        self.divisible = (self.high > self.low).any(axis=1) & (
            np.bincount(box) > _SHORT_RANGE_ROWS
        )
        self.first_half = 2 * (np.cumsum(self.divisible) - 1)
        self._halves = None

    def position(self, box: np.ndarray, tick: np.ndarray) -> np.ndarray:
        """Return the leftmost insertion index in ``order`` for each ``(box, tick)`` pair."""
        return np.searchsorted(self.keys, box * self.stride + tick)

    def halves(self) -> "_Boxes":
        """Return the child boxes formed by bisecting each divisible box on its longest axis."""
        if self._halves is None:
            is_divisible = self.divisible[self.box]
            order = self.order[is_divisible]
            box = self.box[is_divisible]
            axis = np.argmax(self.high - self.low, axis=1)[box]
            coord = self.xyz[order, axis]
            is_upper = coord - self.low[box, axis] > self.high[box, axis] - coord
            child_box = self.first_half[box] + is_upper
            sort_idx = np.argsort(child_box, kind="stable")
            self._halves = _Boxes(
                order[sort_idx], child_box[sort_idx], self.xyz, self.tick
            )
        return self._halves


def _find_neighbour_ranges(
    points: pa.Table, chord: float, earliest: int, latest: int
) -> Iterator[tuple]:
    """Find targets within ``chord`` of each query point and ``earliest`` to ``latest`` after it.

    Yields ``(query_idx, order, begin, end)``, where row ``query_idx[i]`` matches
    ``order[begin[i]:end[i]]``. A box entirely inside the search radius yields a single range
    regardless of its size. Only boxes that cross the boundary are split, which avoids pairwise
    comparisons in dense clusters.
    """
    lat, lon = (
        np.radians(points[name].to_numpy()) for name in ("latitude", "longitude")
    )
    xyz = np.column_stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )
    tile = points["tile"].to_numpy()
    time = points["time"].to_numpy()
    # Ticks are dense ranks of the times, small enough to pack into one sort key with the box id.
    unique_times, tick = np.unique(time, return_inverse=True)
    first_tick = np.searchsorted(unique_times, time + earliest)
    end_tick = np.searchsorted(unique_times, time + latest, side="right")

    targets = np.flatnonzero(points["is_target"].to_numpy())
    tiles, target_box = np.unique(tile[targets], return_inverse=True)
    queries = np.flatnonzero(points["is_seeker"].to_numpy() & np.isin(tile, tiles))
    if not len(queries):
        return
    root_boxes = _Boxes(targets, target_box, xyz, tick)
    pending = [(root_boxes, queries, np.searchsorted(tiles, tile[queries]))]
    while pending:
        boxes, query_idx, box = pending.pop()
        if len(query_idx) > _MAX_OPEN_SEARCHES:
            pending += zip(
                [boxes] * 2, np.array_split(query_idx, 2), np.array_split(box, 2)
            )
            continue
        # A box overlaps if its nearest point is in range, and is contained if its farthest is.
        below = boxes.low[box] - xyz[query_idx]
        above = xyz[query_idx] - boxes.high[box]
        overlaps = _is_within_chord(np.maximum(np.maximum(below, above), 0), chord)
        is_contained = _is_within_chord(np.minimum(below, above), chord)[overlaps]
        query_idx = query_idx[overlaps]
        box = box[overlaps]
        begin = boxes.position(box, first_tick[query_idx])
        end = boxes.position(box, end_tick[query_idx])
        length = end - begin

        # Check short boundary ranges point by point; each match becomes a range of length one.
        short_length = np.where(
            ~is_contained & (length <= _SHORT_RANGE_ROWS), length, 0
        )
        repeated_queries = np.repeat(query_idx, short_length)
        candidate_pos = np.repeat(
            end - np.cumsum(short_length), short_length
        ) + np.arange(len(repeated_queries))
        is_match = _is_within_chord(
            xyz[boxes.order[candidate_pos]] - xyz[repeated_queries], chord
        )
        is_full_match = is_contained & (length > 0)
        yield (
            np.concatenate([query_idx[is_full_match], repeated_queries[is_match]]),
            boxes.order,
            np.concatenate([begin[is_full_match], candidate_pos[is_match]]),
            np.concatenate([end[is_full_match], candidate_pos[is_match] + 1]),
        )
        if (needs_split := ~is_contained & (length > _SHORT_RANGE_ROWS)).any():
            children = boxes.first_half[box[needs_split], None] + [0, 1]
            pending.append(
                (boxes.halves(), np.repeat(query_idx[needs_split], 2), children.ravel())
            )


def _is_within_chord(offsets: np.ndarray, chord: float) -> np.ndarray:
    return np.einsum("ij,ij->i", offsets, offsets) <= chord * chord
