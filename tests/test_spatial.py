"""Tests that compare spatial searches with brute force and check patrol post invariants."""

import numpy as np
import pytest

from blotter.functions.times import DAY
from blotter.operators.proximity import ProximitySearch
from blotter.spatial import queries
from blotter.spatial.hotspots import hotspot_zones
from blotter.spatial.near_repeats import near_repeat_chains, near_repeat_counts
from blotter.spatial.patrol import KM_PER_DEGREE, patrol_posts
from tests.support import (
    connect_duckdb,
    reference_components,
    make_incidents,
    table,
    collect_sorted,
)


@pytest.fixture(scope="module")
def crowd(spark):
    """Return synthetic incidents and their pairwise proximity, time lag and same-crime matrices.

    Covers a dense cluster, a sparse cluster, duplicate coordinates, the antimeridian and a pole.
    """
    rng = np.random.default_rng(3)
    points = np.vstack(
        [
            rng.normal([39, -77], 0.001, (900, 2)),
            rng.normal([39, -77], 0.012, (600, 2)),
            np.tile([39.001, -77.001], (200, 1)),
            rng.normal([0, 180], 0.003, (150, 2)),
            rng.uniform([89.995, -180], [90, 180], (150, 2)),
        ]
    )
    points[:, 1] = (points[:, 1] + 180) % 360 - 180
    hours = 12 * rng.integers(-60, 60, len(points))
    start_times = (
        np.datetime64("1970-01-01", "us") + hours * np.timedelta64(1, "h")
    ).tolist()
    crime_names = rng.choice(["Theft", "Murder"], len(points))
    rows = [
        {
            "record_no": i,
            "latitude": lat,
            "longitude": lon,
            "start_ts": start,
            "crime_name1": name,
        }
        for i, ((lat, lon), start, name) in enumerate(
            zip(points, start_times, crime_names)
        )
    ]
    lat, lon = np.radians(points.T[:, :, None])
    haversine = np.sin((lat - lat.T) / 2) ** 2
    haversine += np.cos(lat) * np.cos(lat.T) * np.sin((lon - lon.T) / 2) ** 2
    lag_hours = hours - hours[:, None]
    is_near = (2 * 6_371_000 * np.arcsin(np.sqrt(haversine)) <= 200) & (
        abs(lag_hours) <= 7 * 24
    )
    return (
        make_incidents(spark, *rows),
        is_near,
        lag_hours,
        crime_names == crime_names[:, None],
    )


@pytest.fixture(
    params=[100_000, 300, 20], ids=["whole tiles", "crowded tiles", "small tiles"]
)
def near(request):
    return ProximitySearch(200, 7 * DAY, block_points=request.param)


def test_near_repeat_counts_match_brute_force(crowd, near):
    incidents_df, is_near, lag_hours, _ = crowd
    is_follower = is_near & (lag_hours > 0)
    first_follower = np.where(is_follower, lag_hours, np.inf).argmin(axis=1)
    expected = [
        (i, n, first_follower[i] if n else None)
        for i, n in enumerate(is_follower.sum(axis=1))
    ]
    assert collect_sorted(near_repeat_counts(incidents_df, near)) == expected


def test_near_repeat_chains_match_brute_force_connected_components(crowd, near):
    incidents_df, is_near, _, is_same_crime = crowd
    chains = reference_components(
        np.argwhere(np.triu(is_near & is_same_crime, 1)).tolist()
    )
    expected = sorted(
        (record_no, min(chain), len(chain)) for chain in chains for record_no in chain
    )
    chains_df = near_repeat_chains(incidents_df, near)
    assert collect_sorted(chains_df, "record_no", "chain_id", "chain_size") == expected


def test_shuffle_size_scales_linearly_for_dense_cluster(spark):
    def make_cluster(size):
        return spark.range(size).selectExpr(
            "id AS point",
            "39 + pmod(xxhash64(id), 1000) * 8e-7 AS latitude",
            "-77 + pmod(xxhash64(-id), 1000) * 8e-7 AS longitude",
            "id AS time",
            "1L AS weight",
        )

    search = ProximitySearch(200, 7 * DAY, block_points=500)
    small_count, large_count = (
        search._tiled(make_cluster(size), [], earliest=1)[0].count()
        for size in (1_000, 8_000)
    )
    assert large_count < 10 * small_count
    assert collect_sorted(
        search.followers(make_cluster(4_000)), "time", "followers", "first_follower"
    ) == [(i, 3_999 - i, i + 1) for i in range(3_999)]


def test_diagonally_adjacent_cells_form_one_hotspot_zone(spark):
    def cell_centre(north, east):
        return {"latitude": (north + 0.5) / 500, "longitude": (east + 0.5) / 500}

    diagonal = [cell_centre(i, -i) for i in range(-300, 300)]
    sparse_cells = [cell_centre(i, 1_000) for i in range(50)]
    zones_df = hotspot_zones(
        make_incidents(
            spark,
            *2 * diagonal,
            cell_centre(7, -7),
            *2 * [cell_centre(0, 3)],
            *sparse_cells,
        )
    )
    assert set(collect_sorted(zones_df, *zones_df.columns[3:])) == {
        (7, -7, 600, 1_201),
        (0, 3, 1, 2),
    }


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_patrol_posts_are_centroids_and_no_worse_than_top_city_baseline(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    posts_df = queries.patrol_posts(spark, data_dir)
    incidents = (
        connect_duckdb(data_dir)
        .sql(
            """
        FROM crime_incidents JOIN cities USING (city)
        WHERE abs(latitude - centre_lat) <= 0.5 AND abs(longitude - centre_lon) <= 0.5"""
        )
        .df()
    )
    all_posts = posts_df.toArrow().to_pandas().sort_values("post_no")
    assert set(all_posts.district) == set(incidents.district)

    for district, district_incidents in incidents.groupby("district"):
        points_km = (
            district_incidents[["latitude", "longitude"]].to_numpy() * KM_PER_DEGREE
        )
        posts = all_posts[all_posts.district == district]
        posts_km = posts[["latitude", "longitude"]].to_numpy() * KM_PER_DEGREE
        assert list(posts.post_no) == list(
            range(1, min(5, len(np.unique(points_km, axis=0))) + 1)
        )
        assert posts_km.tolist() == sorted(posts_km.tolist())

        squared_distances = ((points_km[:, None] - posts_km) ** 2).sum(axis=2)
        for i, post in enumerate(posts.itertuples()):
            is_assigned = squared_distances.argmin(axis=1) == i
            assert post.incidents == is_assigned.sum()
            assert post.squared_km == pytest.approx(
                squared_distances[is_assigned, i].sum(), abs=1e-6
            )
            assert (
                np.hypot(*(points_km[is_assigned].mean(axis=0) - posts_km[i])) <= 0.05
            )

        top_cities = (
            district_incidents.groupby(["city", "centre_lat", "centre_lon"])
            .size()
            .nlargest(5)
        )
        centres_km = (
            np.array([centre for _, *centre in top_cities.index]) * KM_PER_DEGREE
        )
        assert (
            posts.squared_km.sum()
            <= ((points_km[:, None] - centres_km) ** 2).sum(2).min(1).sum() + 1e-6
        )
    assert collect_sorted(queries.patrol_posts(spark, data_dir)) == collect_sorted(
        posts_df
    )


@pytest.mark.parametrize("positions, posts", [(1, 1), (3, 3), (7, 5)])
def test_positions_a_few_metres_apart_get_separate_posts(spark, positions, posts):
    cities = [
        {"city": "Kelm", "district": "West", "centre_lat": 39.0, "centre_lon": -77.0}
    ]
    rows = [
        {"latitude": 39.001 + i * 1e-5, "longitude": -77.001} for i in range(positions)
    ]
    posts_df = patrol_posts(
        make_incidents(spark, *3 * rows), table(spark, "cities", cities)
    )
    counts = [count for (count,) in collect_sorted(posts_df, "incidents")]
    assert (len(counts), sum(counts)) == (posts, 3 * positions)
