"""Detect hotspot grid cells and cluster them into zones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.geo import grid_cell_columns, has_valid_coordinates
from blotter.operators.components import connected_components
from blotter.operators.counts import sum_by_group, count_incidents, global_aggregate
from blotter.operators.joins import join_lookup
from blotter.operators.ranking import top_per_group
from blotter.reports.districts import filter_to_listed_cities
from blotter.reports.tallies import CELLS_PER_DEGREE, SharedCounts, by_cell
from blotter.sources.scratch import materialize


def geo_hotspots(
    incidents: DataFrame | SharedCounts,
    cities: DataFrame,
    count: int = 3,
    cells_per_degree: int = CELLS_PER_DEGREE,
) -> DataFrame:
    """Return each district's top cells by incident count, breaking ties south first, then west."""
    city_cell_counts = by_cell(cells_per_degree).of(incidents)
    group_keys = ["district", "lat_cell", "lon_cell"]
    cell_counts = sum_by_group(
        filter_to_listed_cities(city_cell_counts, cities), group_keys, "incidents"
    )
    return top_per_group(
        cell_counts, ["district"], "incidents DESC, lat_cell, lon_cell", count
    )


def hotspot_zones(incidents: DataFrame, cells_per_degree: int = 500) -> DataFrame:
    """Cluster adjacent hotspot cells, including diagonal neighbours, into zones of any shape.

    A cell is a hotspot if its incident count exceeds the mean over non-empty cells. Each hotspot
    is returned with its zone's highest-count cell, which identifies the zone, and the zone's cell
    and incident counts.
    """
    row_stride = 360 * cells_per_degree + 3
    cell_counts = count_incidents(
        incidents.filter(has_valid_coordinates()), *grid_cell_columns(cells_per_degree)
    )
    hotspots = materialize(
        cell_counts.filter(
            F.col("incidents")
            > global_aggregate(cell_counts, "sum(incidents) DIV count(*)")
        ).withColumn("node", F.expr(f"lat_cell * {row_stride} + lon_cell"))
    )
    forward_neighbours = ", ".join(
        f"node + {offset}" for offset in (1, row_stride - 1, row_stride, row_stride + 1)
    )
    edges = hotspots.selectExpr(
        "xxhash64(shiftright(lat_cell, 7), shiftright(lon_cell, 7)) AS area",
        "node AS a",
        f"explode(array({forward_neighbours})) AS b",
    ).join(hotspots.selectExpr("node AS b"), "b", "left_semi")
    zone_members = materialize(
        hotspots.join(connected_components(edges), "node", "left").selectExpr(
            "lat_cell", "lon_cell", "incidents", "coalesce(component, node) AS zone"
        )
    )
    top_cell = "min(struct(-incidents, lat_cell, lon_cell))"
    zones = zone_members.groupBy("zone").agg(
        F.expr(f"{top_cell}.lat_cell AS zone_lat_cell"),
        F.expr(f"{top_cell}.lon_cell AS zone_lon_cell"),
        F.expr("count(*) AS zone_cells"),
        F.expr("sum(incidents) AS zone_incidents"),
    )
    return join_lookup(zone_members, zones, ["zone"]).drop("zone")
