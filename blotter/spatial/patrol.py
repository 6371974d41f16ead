"""Patrol post placement using k-means on incident locations, for all districts at once.

Full scans of the positions dominate the cost, so centroids are first seeded on a coarse grid whose
size depends on a district's area rather than its incident count. The first exact iteration compares
this seed with one based on the centres of the busiest cities. The lower-cost plan is refined until
every post converges to the mean of its incidents, which usually takes one or two iterations.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.geo import grid_cell_columns
from blotter.operators.counts import sum_by_group, count_incidents
from blotter.operators.joins import join_lookup
from blotter.operators.ranking import keep_first, top_per_group
from blotter.sources.scratch import materialize

# Planar approximation of the region: kilometres per degree of latitude and of longitude.
KM_PER_DEGREE = (111.0, 86.0)

# Positions further than this from their city's centre, in degrees, are dropped as invalid.
_MAX_OFFSET = 0.5
# A post has converged once it is within this many kilometres of the mean of its incidents.
_CONVERGENCE_KM = 0.04
_GRID_CELLS_PER_DEGREE = 200
_GRID_INITIALISATIONS = 6
_GRID_ITERATIONS = 100


def patrol_posts(
    incidents: DataFrame, cities: DataFrame, num_posts: int = 5
) -> DataFrame:
    """Place up to ``num_posts`` posts per district, numbered south to north, then west to east.

    ``incidents`` counts the rows nearest to a post and ``squared_km`` sums their squared distances.
    A district with fewer distinct positions gets one post per position. Results are deterministic.
    """
    locations = incidents.select("record_no", "city", "latitude", "longitude")
    valid_locations = (
        join_lookup(locations, cities, ["city"])
        .filter(f"abs(latitude - centre_lat) <= {_MAX_OFFSET}")
        .filter(f"abs(longitude - centre_lon) <= {_MAX_OFFSET}")
    )
    positions = materialize(
        count_incidents(valid_locations, "district", "city", "latitude", "longitude")
    )
    plans = _seed_from_busiest_cities(positions, cities, num_posts).unionByName(
        _seed_from_grid(positions, num_posts)
    )
    converged = None
    while True:
        scored_plans = _run_kmeans_iteration(positions, materialize(plans), num_posts)
        best_plans = materialize(keep_first(scored_plans, ["district"], "cost, plan"))
        newly_converged = best_plans.filter("is_settled").selectExpr(
            "district", "inline(posts)"
        )
        converged = (
            newly_converged
            if converged is None
            else converged.unionByName(newly_converged)
        )
        plans = best_plans.filter("NOT is_settled").selectExpr(
            "district", "plan", "next_sites AS sites"
        )
        if plans.isEmpty():
            return converged


def _seed_from_busiest_cities(
    positions: DataFrame, cities: DataFrame, num_posts: int
) -> DataFrame:
    city_counts = sum_by_group(positions, ["city"], "incidents").join(cities, "city")
    centroids_sql = (
        "sort_array(collect_set(struct(centre_lat AS lat, centre_lon AS lon)))"
    )
    return (
        top_per_group(city_counts, ["district"], "incidents DESC, city", num_posts)
        .groupBy("district", F.expr("'cities' AS plan"))
        .agg(F.expr(centroids_sql).alias("sites"))
    )


def _seed_from_grid(positions: DataFrame, num_posts: int) -> DataFrame:
    def fit_kmeans_with_restarts(cells: pa.Table) -> pa.Table:
        cells = cells.sort_by([("lat", "ascending"), ("lon", "ascending")])
        coords_km = np.column_stack([cells["lat"], cells["lon"]]) * KM_PER_DEGREE
        weights = cells["incidents"].to_numpy().astype(float)
        rng = np.random.default_rng(0)

        def squared_distances(centroids):
            return ((coords_km[:, None] - centroids) ** 2).sum(axis=2)

        def fit_kmeans():
            centroids = np.empty((0, 2))
            sampling_weights = weights
            while len(centroids) < num_posts and sampling_weights.any():
                centroids = np.vstack(
                    [
                        centroids,
                        rng.choice(
                            coords_km, p=sampling_weights / sampling_weights.sum()
                        ),
                    ]
                )
                sampling_weights = weights * squared_distances(centroids).min(axis=1)
            for _ in range(_GRID_ITERATIONS):
                labels, previous_centroids = (
                    squared_distances(centroids).argmin(axis=1),
                    centroids,
                )
                cluster_masks = [labels == label for label in np.unique(labels)]
                centroids = np.array(
                    [
                        np.average(coords_km[mask], 0, weights[mask])
                        for mask in cluster_masks
                    ]
                )
                if np.array_equal(centroids, previous_centroids):
                    break
            return centroids

        fits = (fit_kmeans() for _ in range(_GRID_INITIALISATIONS))
        lat, lon = (
            min(
                fits,
                key=lambda centroids: weights @ squared_distances(centroids).min(1),
            )
            / KM_PER_DEGREE
        ).T
        return pa.table(
            {"district": cells["district"][: len(lat)], "lat": lat, "lon": lon}
        )

    return (
        positions.groupBy("district", *grid_cell_columns(_GRID_CELLS_PER_DEGREE))
        .agg(
            F.expr(f"{_weighted_mean_sql('latitude')} AS lat"),
            F.expr(f"{_weighted_mean_sql('longitude')} AS lon"),
            F.expr("sum(incidents) AS incidents"),
        )
        .groupBy("district")
        .applyInArrow(
            fit_kmeans_with_restarts, "district STRING, lat DOUBLE, lon DOUBLE"
        )
        .groupBy("district", F.expr("'grid' AS plan"))
        .agg(F.expr("sort_array(collect_set(struct(lat, lon))) AS sites"))
    )


def _run_kmeans_iteration(
    positions: DataFrame, plans: DataFrame, num_posts: int
) -> DataFrame:
    """Run one exact iteration and return each plan's ``posts``, ``cost`` and updated centroids."""
    lat_scale, lon_scale = KM_PER_DEGREE
    distances_sql = ", ".join(
        f"pow((latitude - get(sites, {i}).lat) * {lat_scale}D, 2)"
        f" + pow((longitude - get(sites, {i}).lon) * {lon_scale}D, 2)"
        for i in range(num_posts)
    )
    clusters = (
        join_lookup(positions, plans, ["district"])
        .withColumn("distances", F.expr(f"array({distances_sql})"))
        .withColumn("squared", F.expr("array_min(distances)"))
        .withColumn(
            "site", F.expr("sites[int(array_position(distances, squared)) - 1]")
        )
        .groupBy("district", "plan", "site.lat", "site.lon")
        .agg(
            F.expr("sum(incidents) AS incidents"),
            F.expr("sum(CAST(squared * incidents AS DECIMAL(32, 12))) AS cost"),
            F.expr(
                f"struct({_weighted_mean_sql('latitude')} lat, {_weighted_mean_sql('longitude')} lon) AS mean"
            ),
            F.expr(
                "min(latitude) < max(latitude) OR min(longitude) < max(longitude) AS can_split"
            ),
            F.expr(
                "max(struct(squared, struct(latitude lat, longitude lon) site)) AS farthest"
            ),
        )
    )
    centroid_shift_sql = (
        f"hypot((mean.lat - lat) * {lat_scale}D, (mean.lon - lon) * {lon_scale}D)"
    )
    # If a plan has too few posts, add a centroid at the farthest position of a splittable cluster.
    extra_centroid_sql = f"IF(count(*) < {num_posts}, (max(farthest) FILTER (WHERE can_split)).site, NULL)"
    sorted_clusters_sql = "sort_array(collect_list(struct(lat, lon, incidents, cost)))"
    post_sql = """struct(i + 1 AS post_no, beat.lat AS latitude, beat.lon AS longitude,
        beat.incidents AS incidents, double(beat.cost) AS squared_km)"""
    return clusters.groupBy("district", "plan").agg(
        F.expr("sum(cost) AS cost"),
        F.expr(
            f"max({centroid_shift_sql}) <= {_CONVERGENCE_KM} AND {extra_centroid_sql} IS NULL AS is_settled"
        ),
        F.expr(
            f"sort_array(array_compact(collect_list(mean) || array({extra_centroid_sql}))) AS next_sites"
        ),
        F.expr(f"transform({sorted_clusters_sql}, (beat, i) -> {post_sql}) AS posts"),
    )


def _weighted_mean_sql(column: str) -> str:
    """Build SQL for a weighted mean, summing as decimals so that row order does not affect it."""
    weighted_sum_sql = f"double(sum(CAST({column} * incidents AS DECIMAL(32, 14))))"
    return f"least(greatest({weighted_sum_sql} / sum(incidents), min({column})), max({column}))"
