"""Kernel density estimation for incident heatmaps."""

import math

from pyspark.sql import DataFrame

from blotter.functions.geo import (
    EARTH_RADIUS_METRES,
    grid_cell_columns,
    has_valid_coordinates,
)
from blotter.operators.counts import sum_by_group, count_incidents


def density_heatmap(
    incidents: DataFrame, bandwidth_metres: float = 500, cells_per_degree: int = 500
) -> DataFrame:
    """Return each non-empty cell's incident count and the quartic kernel ``density`` at its centre.

    Each distinct position adds its weight to the few cell centres within the bandwidth, and those
    contributions are summed before the shuffle. The cost is linear in the number of positions
    regardless of cell density, and there is no binning approximation.
    """
    valid_incidents = incidents.filter(has_valid_coordinates())
    position_counts = count_incidents(valid_incidents, "latitude", "longitude")
    cell_counts = count_incidents(valid_incidents, *grid_cell_columns(cells_per_degree))
    # Cells at exactly 90 degrees north or 180 degrees east share their centres with other cells.
    num_lon_cells = 360 * cells_per_degree
    pole_row = 90 * cells_per_degree
    wrapped_cells = cell_counts.selectExpr(
        "*",
        f"least(lat_cell, {pole_row - 1}) AS grid_row",
        f"pmod(lon_cell + IF(lat_cell = {pole_row}, {num_lon_cells // 2}, 0), {num_lon_cells}) AS grid_column",
    )
    grid_keys = ["grid_row", "grid_column"]
    densities = sum_by_group(
        _compute_kernel_contributions(
            position_counts, bandwidth_metres, cells_per_degree
        ),
        grid_keys,
        "density",
    )
    return wrapped_cells.join(densities.hint("merge"), grid_keys).drop(*grid_keys)


def _compute_kernel_contributions(
    positions: DataFrame, bandwidth_metres: float, cells_per_degree: int
) -> DataFrame:
    """Compute each position's kernel contribution to every cell centre within the bandwidth.

    Distances use the haversine formula, where ``rise`` is the latitude term and ``narrowing`` is
    the product of cosines that scales the longitude term.
    """
    bandwidth_radians = bandwidth_metres / EARTH_RADIUS_METRES
    num_lon_cells = 360 * cells_per_degree

    def explode_cells_sql(coordinate: str, radius: str) -> str:
        first = f"floor(({coordinate} - {radius}) * {cells_per_degree} + 0.5D)"
        last = f"floor(({coordinate} + {radius}) * {cells_per_degree} - 0.5D)"
        return f"explode(sequence({first}, least(greatest({last}, {first}), {first} + {num_lon_cells - 1})))"

    def centre_sql(cell: str) -> str:
        return f"({cell} + 0.5D) / {cells_per_degree}"

    max_lon_term = f"greatest({math.sin(bandwidth_radians / 2) ** 2}D - rise, 0D)"
    half_width = f"IF({max_lon_term} >= narrowing, 181, degrees(2 * asin(sqrt({max_lon_term} / narrowing))))"
    lon_haversine = f"pow(sin(radians({centre_sql('lon_cell')} - longitude) / 2), 2)"
    distance = f"2 * asin(sqrt(least(rise + narrowing * {lon_haversine}, 1D)))"
    return (
        positions.selectExpr(
            "*",
            f"{explode_cells_sql('latitude', f'{math.degrees(bandwidth_radians)}D')} AS grid_row",
        )
        .filter(f"abs({centre_sql('grid_row')}) < 90")
        .selectExpr(
            "*",
            f"pow(sin(radians({centre_sql('grid_row')} - latitude) / 2), 2) AS rise",
            f"cos(radians(latitude)) * cos(radians({centre_sql('grid_row')})) AS narrowing",
        )
        .selectExpr("*", f"{half_width} AS half_width")
        .selectExpr("*", f"{explode_cells_sql('longitude', 'half_width')} AS lon_cell")
        .selectExpr(
            "grid_row",
            f"pmod(lon_cell, {num_lon_cells}) AS grid_column",
            f"incidents * pow(greatest(1 - pow({distance} / {bandwidth_radians}D, 2), 0D), 2) AS density",
        )
    )
