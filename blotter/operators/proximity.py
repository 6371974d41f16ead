"""Exact spatiotemporal neighbour searches.

Space and time are partitioned into tiles. A point is a *query point* (``is_seeker``) in its home
tile, and a *target* there and in the neighbouring tiles within range, so each tile can be searched
independently.

A hot tile is split by location and time into *blocks* of bounded size. Block pairs that are
entirely in or out of range are resolved from their summaries. Only the remaining pairs are searched
in a task, so a dense cluster in one spot is shuffled a fixed number of times regardless of size.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.geo import EARTH_RADIUS_METRES, cartesian_metres
from blotter.functions.numbers import floor_div_sql
from blotter.operators import kernels
from blotter.operators.components import (
    PARTIAL_COMPONENT_SCHEMA,
    merge_partial_components,
)
from blotter.operators.joins import join_lookup, join_many_to_many
from blotter.operators.skew import get_shuffle_partitions
from blotter.sources.scratch import materialize

# Tile side and duration as multiples of the search radius and horizon. These replicate each point
# about 1.6, 3 and 9 times, so smaller tiles are worthwhile only when larger ones would be hot.
_TILE_SIZES = ((16, 8), (6, 3), (3, 1))

_POINT_COLUMNS = ["point", "latitude", "longitude", "time", "weight"]

# Try finer cells while the blocks shuffle each point more than this many times on average.
_SPARSE_PAIR_THRESHOLD = 8
# A 1 mm margin prevents floating-point error from affecting results at a boundary.
_TOLERANCE_METRES = 0.001


@dataclass(frozen=True)
class _Blocks:
    """The ``points`` of crowded tiles with their ``block``, and the ``pairs`` of blocks in reach.

    A pair is a summary ``s`` of one block's seekers and ``t`` of a block's targets. It ``is_whole``
    if each of the former reaches all of the latter. The other pairs hold ``rows`` together.
    """

    points: DataFrame
    pairs: DataFrame
    rows: int

    def meetings(self) -> DataFrame:
        """Return the query points and targets of each partial pair as a separate tile."""
        pair_blocks = self.pairs.filter("NOT is_whole").selectExpr(
            "s.block AS seekers",
            "t.block AS targets",
            "explode(array_distinct(array(s.block, t.block))) AS block",
        )
        pair_points = join_lookup(self.points, pair_blocks, ["block"]).selectExpr(
            *_POINT_COLUMNS,
            "xxhash64(seekers, targets) AS tile",
            "at_home AND block = seekers AS is_seeker",
            "block = targets AS is_target",
        )
        return pair_points.filter("is_seeker OR is_target")

    def settled_followers(self) -> DataFrame:
        """Return follower totals from full matches, in the ``kernels.count_followers`` format."""
        block_totals = (
            self.pairs.filter("is_whole")
            .groupBy("s.block")
            .agg(F.expr("sum(t.weight) AS followers"), F.expr("min(t.first) AS first"))
        )
        return join_lookup(
            self.points.filter("at_home"), block_totals, ["block"]
        ).select("latitude", "longitude", "time", "followers", "first.*")

    def settled_pieces(self) -> DataFrame:
        """Return the points connected by full matches, in the ``kernels.link_points`` format."""
        full_matches = self.pairs.filter(
            "is_whole AND (s.block <> t.block OR t.size > 1)"
        )
        representatives = full_matches.selectExpr("""
            stack(2, s.block, s.first.point, true, t.block, t.first.point, false)
            AS (block, piece, only_seekers)""")
        members = join_lookup(self.points, representatives.distinct(), ["block"])
        members = members.filter("at_home OR NOT only_seekers").select("point", "piece")
        return members.union(full_matches.select("s.first.point", "t.first.point"))


@dataclass(frozen=True)
class ProximitySearch:
    """Neighbour search within ``metres`` of great-circle distance and ``horizon`` microseconds.

    Both searches take a materialized table of points with a unique ``point`` id, ``latitude``,
    ``longitude``, ``time`` in microseconds and an integer ``weight``.
    """

    metres: float
    horizon: int
    block_points: int = 100_000

    def followers(self, points: DataFrame) -> DataFrame:
        """Sum the weights of strictly later neighbours for each position and time that has any.

        ``first_follower`` is the earliest of them, with ties broken by lowest id. Points must be
        unique by position and time.
        """
        schema = """latitude DOUBLE, longitude DOUBLE, time BIGINT,
            followers BIGINT, first_time BIGINT, first_point BIGINT"""
        tiles, blocks = self._tiled(points, [], earliest=1)
        matches = self._search(tiles, kernels.count_followers, schema)
        matches = matches.union(blocks.settled_followers()) if blocks else matches
        return matches.groupBy("latitude", "longitude", "time").agg(
            F.expr("sum(followers) AS followers"),
            F.expr(
                "min(struct(first_time, first_point)).first_point AS first_follower"
            ),
        )

    def clusters(self, points: DataFrame, within: Sequence[str] = ()) -> DataFrame:
        """Return the ``component`` of each point (``node``) that has a neighbour in its group."""
        tiles, blocks = self._tiled(points, within, earliest=0)
        components = self._search(tiles, kernels.link_points, PARTIAL_COMPONENT_SCHEMA)
        return merge_partial_components(
            components.union(blocks.settled_pieces()) if blocks else components
        )

    @property
    def _chord(self) -> float:
        """The search radius as a chord length on the unit sphere."""
        return 2 * math.sin(self.metres / EARTH_RADIUS_METRES / 2)

    def _search(self, tiles: DataFrame, kernel: Callable, schema: str) -> DataFrame:
        chord, horizon = self._chord, self.horizon
        return (
            tiles.repartition(get_shuffle_partitions(tiles.sparkSession), "tile")
            .sortWithinPartitions("tile", "time", "point")
            .mapInArrow(lambda batches: kernel(batches, chord, horizon), schema)
        )

    def _tiled(
        self, points: DataFrame, within: Sequence[str], earliest: int
    ) -> tuple[DataFrame, _Blocks | None]:
        """The rows to be searched by ``tile``, and the blocks of the crowded tiles, if any.

        Tiles are made smaller until none is crowded, or as small as they get.
        """
        search_cols = [
            *_POINT_COLUMNS,
            "tile",
            "at_home AS is_seeker",
            "true AS is_target",
        ]
        for radius_factor, horizon_factor in _TILE_SIZES:
            replicas = self._copy_to_tiles(
                points, within, radius_factor, horizon_factor
            )
            tile_sizes = replicas.groupBy("tile").agg(
                F.expr("count(*) AS size"), F.expr("any(at_home) AS used")
            )
            hot_tiles = materialize(tile_sizes.filter(f"size > {self.block_points}"))
            max_size, total_size = hot_tiles.selectExpr(
                "max(size)", "sum(IF(used, size, 0))"
            ).first()
            if not max_size:
                return replicas.selectExpr(*search_cols), None
        hot_points = materialize(
            join_lookup(replicas, hot_tiles.filter("used"), ["tile"], "left_semi")
        )
        best_blocks = self._cut_into_blocks(hot_points, math.inf, earliest)
        for level in range(math.ceil(math.log(max_size / self.block_points, 8)) + 1):
            if best_blocks.rows > _SPARSE_PAIR_THRESHOLD * total_size:
                finer_blocks = self._cut_into_blocks(
                    hot_points, self.metres / 2 ** (level + 1), earliest
                )
                best_blocks = (
                    finer_blocks
                    if finer_blocks.rows < best_blocks.rows
                    else best_blocks
                )
        sparse_points = join_lookup(
            replicas, hot_tiles, ["tile"], "left_anti"
        ).selectExpr(*search_cols)
        return sparse_points.unionByName(best_blocks.meetings()), best_blocks

    def _copy_to_tiles(
        self,
        points: DataFrame,
        within: Sequence[str],
        radius_factor: int,
        horizon_factor: int,
    ) -> DataFrame:
        radius = self.metres + _TOLERANCE_METRES
        side = radius_factor * radius
        duration = horizon_factor * self.horizon + 1
        home_tile = {axis: f"floor({axis} / {side}D)" for axis in "xyz"}
        home_tile["time"] = floor_div_sql("time", duration)
        spans = {
            axis: f"floor(({axis} - {radius}D) / {side}D), floor(({axis} + {radius}D) / {side}D)"
            for axis in "xyz"
        }
        spans["time"] = (
            f"{floor_div_sql(f'time - {self.horizon}', duration)}, {home_tile['time']}"
        )
        replicas = points.withColumns(cartesian_metres())
        for axis, span in spans.items():
            replicas = replicas.withColumn(
                f"tile_{axis}", F.expr(f"explode(sequence({span}))")
            )
        return replicas.selectExpr(
            *_POINT_COLUMNS,
            f"xxhash64({', '.join([*within, *(f'tile_{axis}' for axis in home_tile)])}) AS tile",
            " AND ".join(f"tile_{axis} = {tile}" for axis, tile in home_tile.items())
            + " AS at_home",
        )

    def _cut_into_blocks(
        self, hot_points: DataFrame, cell_metres: float, earliest: int
    ) -> _Blocks:
        """Split tiles into cells, merge each tile's sparse cells, then split the cells by time."""
        cell = F.xxhash64(
            "tile", *(F.floor(F.col(axis) / cell_metres) for axis in "xyz")
        )
        cell_points = hot_points.withColumns(cartesian_metres()).withColumn(
            "cell", cell
        )
        dense_cells = (
            cell_points.groupBy("cell")
            .count()
            .filter(f"count > {self.block_points // 4}")
        )
        points = materialize(
            join_lookup(cell_points, materialize(dense_cells), ["cell"], "left")
            .withColumn("cell", F.expr("IF(count IS NULL, tile, cell)"))
            .repartitionByRange(
                hot_points.count() // self.block_points + 1, "cell", "time", "point"
            )
            .withColumn("block", F.xxhash64("cell", F.spark_partition_id()))
            .drop("cell", "count")
        )
        queries = _summarise_blocks(points.filter("at_home"), "s")
        targets = _summarise_blocks(points, "t")

        def build_distance_sql(*offsets: str) -> str:
            squares = (
                f"pow(greatest(0, {', '.join(offsets).format(axis)}), 2)"
                for axis in "xyz"
            )
            return f"sqrt({' + '.join(squares)})"

        chord = self._chord * EARTH_RADIUS_METRES
        min_distance = build_distance_sql(
            "t.low_{0} - s.high_{0}", "s.low_{0} - t.high_{0}"
        )
        max_distance = build_distance_sql(
            "t.high_{0} - s.low_{0}", "s.high_{0} - t.low_{0}"
        )
        min_lag = "t.low_time - s.high_time"
        max_lag = "t.high_time - s.low_time"
        pairs = materialize(
            join_many_to_many(queries, targets, ["tile"])
            .filter(f"{min_distance} <= {chord + _TOLERANCE_METRES}D")
            .filter(f"{max_lag} >= {earliest} AND {min_lag} <= {self.horizon}")
            .selectExpr(
                "s",
                "t",
                f"""{max_distance} <= {chord - _TOLERANCE_METRES}D
                AND {min_lag} >= {earliest} AND {max_lag} <= {self.horizon} AS is_whole""",
            )
        )
        shuffle_rows = pairs.selectExpr(
            "sum(IF(is_whole, 0, s.size + t.size))"
        ).first()[0]
        return _Blocks(points, pairs, shuffle_rows or 0)


def _summarise_blocks(points: DataFrame, output_col: str) -> DataFrame:
    """Return each block's ``tile`` and a struct of its size, weight, earliest point and bounds."""
    bounds = ", ".join(
        f"min({a}) AS low_{a}, max({a}) AS high_{a}" for a in (*"xyz", "time")
    )
    summary = f"""struct(block, count(*) AS size, sum(weight) AS weight,
        min(struct(time, point)) AS first, {bounds}) AS {output_col}"""
    return materialize(
        points.groupBy("tile", "block").agg(F.expr(summary)).drop("block")
    )
