"""Validate the city names and coordinates of stored incidents against the city reference table."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.geo import (
    EARTH_RADIUS_METRES,
    grid_cell_columns,
    distance_metres_sql,
    has_valid_coordinates,
)
from blotter.operators.counts import count_incidents
from blotter.operators.joins import join_lookup
from blotter.operators.ranking import keep_first
from blotter.sources.scratch import materialize

# Maximum number of city centres packed into one row for the nearest-neighbour search.
CENTRES_PER_PAGE = 2_000

# Common coordinate entry errors, mapped to the latitude and longitude expressions that fix them.
COORDINATE_CORRECTIONS = {
    "swapped": "longitude, latitude",
    "latitude_sign": "-latitude, longitude",
    "longitude_sign": "latitude, -longitude",
}

_CELLS_PER_DEGREE = 20
_METRES_TO_CENTRE_SQL = distance_metres_sql("c.centre_lat", "c.centre_lon")


def repair_city_names(
    incidents: DataFrame, cities: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Suggest the closest reference city for each unmatched name by case-insensitive edit distance.

    Reference names are split into ``max_edits + 1`` segments. A name within ``max_edits`` contains
    one segment intact at a nearby offset, so segments serve as blocking keys to limit comparisons.
    """
    unmatched = (
        count_incidents(incidents, "city")
        .filter("city NOT IN ('Unknown', '')")
        .join(cities, "city", "left_anti")
        .withColumn("name", F.expr("lower(city)"))
    )
    num_segments = max_edits + 1
    segment_start_sql = f"int(size * piece_no DIV {num_segments})"
    segment_length_sql = (
        f"int(size * (piece_no + 1) DIV {num_segments}) - {segment_start_sql}"
    )
    segment_index = F.expr(f"explode(sequence(0, {max_edits}))")
    reference_segments = (
        cities.selectExpr("city AS suggested_city", "lower(city) AS listed_name")
        .withColumn("size", F.expr("length(listed_name)"))
        .withColumn("piece_no", segment_index)
        .withColumn(
            "piece",
            F.expr(
                f"substr(listed_name, {segment_start_sql} + 1, {segment_length_sql})"
            ),
        )
    )
    shifted_segments_sql = f"""transform(sequence(-{max_edits}, {max_edits}),
        shift -> substr(name, greatest({segment_start_sql} + shift, 0) + 1, {segment_length_sql}))"""
    candidate_lengths_sql = (
        f"sequence(greatest(length(name) - {max_edits}, 0), length(name) + {max_edits})"
    )
    probes = (
        unmatched.withColumn("size", F.expr(f"explode({candidate_lengths_sql})"))
        .withColumn("piece_no", segment_index)
        .withColumn("piece", F.expr(f"explode(array_distinct({shifted_segments_sql}))"))
    )
    return (
        join_lookup(probes, reference_segments, ["size", "piece_no", "piece"], "left")
        .withColumn("edits", F.expr("levenshtein(name, listed_name)"))
        .groupBy("city", "incidents")
        .agg(
            F.expr(
                f"min(IF(edits <= {max_edits}, struct(edits, suggested_city), NULL)) AS best"
            )
        )
        .select("city", "incidents", "best.suggested_city", "best.edits")
    )


def misplaced_incidents(
    incidents: DataFrame,
    cities: DataFrame,
    max_km: float = 25,
    page_size: int = CENTRES_PER_PAGE,
) -> DataFrame:
    """Return incidents whose coordinates are ``out_of_range`` or ``far`` from their reported city.

    ``far`` rows include the distance to the reported city's centre and the ``nearest_city``.
    """
    geolocated = incidents.select("record_no", "city", "latitude", "longitude").filter(
        "latitude IS NOT NULL AND longitude IS NOT NULL"
    )
    centres = _get_city_centres(cities)
    outliers = (
        join_lookup(geolocated.filter(has_valid_coordinates()), centres, ["city"])
        .withColumn(
            "km_from_city",
            F.expr(f"{distance_metres_sql('centre_lat', 'centre_lon')} / 1000"),
        )
        .filter(f"km_from_city > {max_km}")
        .withColumn("problem", F.lit("far"))
    )
    out_of_range = geolocated.filter(~has_valid_coordinates()).selectExpr(
        "record_no", "city", "'out_of_range' AS problem"
    )
    enriched_outliers = _with_nearest_city(outliers, centres, page_size)
    return enriched_outliers.unionByName(out_of_range, allowMissingColumns=True)


def repair_coordinates(
    incidents: DataFrame, cities: DataFrame, max_km: float = 25
) -> DataFrame:
    """Suggest coordinates for incidents placed outside their city by one entry error (``slip``).

    Each row has the corrected coordinates and their distance from the city centre. If several
    corrections fall within ``max_km``, the one closest to the centre is chosen.
    """
    geolocated = incidents.select("record_no", "city", "latitude", "longitude").dropna()
    distance_km_sql = f"{distance_metres_sql('centre_lat', 'centre_lon')} / 1000"
    is_near_city = has_valid_coordinates() & F.expr(f"{distance_km_sql} <= {max_km}")
    corrections_sql = ", ".join(
        f"'{error_type}', {fix_sql}"
        for error_type, fix_sql in COORDINATE_CORRECTIONS.items()
    )
    candidates = (
        join_lookup(geolocated, _get_city_centres(cities), ["city"])
        .filter(~is_near_city)
        .selectExpr(
            "* EXCEPT (latitude, longitude)",
            f"stack({len(COORDINATE_CORRECTIONS)}, {corrections_sql}) AS (slip, latitude, longitude)",
        )
        .filter(is_near_city)
        .selectExpr(
            "record_no",
            "city",
            "slip",
            "latitude",
            "longitude",
            f"{distance_km_sql} AS km_from_city",
        )
    )
    return keep_first(candidates, ["record_no"], "km_from_city, slip")


def _get_city_centres(cities: DataFrame) -> DataFrame:
    return cities.select("city", "centre_lat", "centre_lon").dropna()


def _with_nearest_city(
    incidents: DataFrame, centres: DataFrame, page_size: int
) -> DataFrame:
    """Add ``nearest_city``, comparing each incident only with its grid cell's candidate centres."""
    cell_keys = ["lat_cell", "lon_cell"]
    with_cells = materialize(
        incidents.select("*", *grid_cell_columns(_CELLS_PER_DEGREE))
    )
    candidates = materialize(
        _find_candidate_centres(
            with_cells.select(*cell_keys).distinct(), centres, page_size
        )
    )
    nearest_sql = f"array_min(transform(centres, c -> struct({_METRES_TO_CENTRE_SQL}, c.city AS city)))"
    return (
        join_lookup(with_cells, candidates, cell_keys)
        .withColumn("nearest", F.expr(nearest_sql))
        .groupBy("record_no", "city", "problem", "km_from_city")
        .agg(F.expr("min(nearest).city AS nearest_city"))
    )


def _find_candidate_centres(
    cells: DataFrame, centres: DataFrame, page_size: int
) -> DataFrame:
    """For each grid cell, return the city centres that could be nearest to a point inside it.

    Centres are searched in pages of bounded size; a regional city list fits in one page.
    """
    page_count = max(1, math.ceil(centres.count() / page_size))
    pages = centres.groupBy(
        F.expr(f"int(pmod(xxhash64(city), {page_count})) AS page")
    ).agg(F.expr("collect_list(struct(city, centre_lat, centre_lon)) AS centres"))
    probes = cells.selectExpr(
        "*",
        f"(lat_cell + 0.5D) / {_CELLS_PER_DEGREE} AS latitude",
        f"(lon_cell + 0.5D) / {_CELLS_PER_DEGREE} AS longitude",
        f"explode(sequence(0, {page_count - 1})) AS page",
    )
    # Every point in a cell is within one side length of its midpoint, so centres more than two
    # side lengths further from the midpoint than the nearest centre can safely be pruned.
    side_metres = math.radians(1 / _CELLS_PER_DEGREE) * EARTH_RADIUS_METRES
    candidates_sql = f"""aggregate(centres, double('inf'), (best, c) -> least(best, {_METRES_TO_CENTRE_SQL}),
        best -> filter(centres, c -> {_METRES_TO_CENTRE_SQL} <= best + {2 * side_metres}D)) AS centres"""
    return join_lookup(probes, pages, ["page"]).selectExpr(
        *cells.columns, candidates_sql
    )
