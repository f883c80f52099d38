"""Tests for spatial jobs on synthetic networks: dense clusters, the date line, poles, storms and sensor changes."""

import math
import random
import statistics
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import explode, spark_partition_id

from skyledger.functions.geo import cartesian_km
from skyledger.operators.nearest import SITES_PER_REGION, Regions
from skyledger.operators.proximity import (
    catalog_sites,
    find_site_pairs,
    find_neighbourhoods,
)
from skyledger.plans.spatial.buddies import _get_latest_per_hour, check_against_buddies
from skyledger.plans.spatial.homogenize import (
    ShiftRules,
    find_change_points,
    homogenize,
    homogenize_series,
)
from skyledger.plans.spatial.network import cluster_sites, nearest_locations
from skyledger.plans.spatial.rain import find_rain_systems
from skyledger.plans.spatial.storms import mesh_storm_tracks, storm_tracks, track_storms
from skyledger.plans.spatial.thinning import thin_sites
from skyledger.sources.tables import HISTORY, LOCATIONS
from skyledger.sql_specs import load_sql_spec
from tests.support.compare import (
    assert_matches_sql,
    assert_rows_equal,
    to_dicts,
    to_tuples,
    run_sql,
)
from tests.support.plans import ADVISORY_SIZE, session_setting, count_shuffled_rows
from tests.support.rows import (
    NAN,
    append_parquet_file,
    at,
    make_catalog_df,
    make_history_df,
    observation,
    place,
)

KM_PER_DEGREE = 111.195


def wrap_longitude(lon):
    return (lon + 180) % 360 - 180


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write a spatially skewed dataset with two readings per site and return its directory.

    It has clusters of varying density, a long chain across the date line, a polar cap and isolated sites.
    """
    rng = random.Random(4)

    def make_cluster(lat, lon, spread, size):
        return [
            (lat + rng.gauss(0, spread), wrap_longitude(lon + rng.gauss(0, spread)))
            for _ in range(size)
        ]

    points = (
        make_cluster(48, 2, 0, 40)
        + make_cluster(48, 2, 1e-4, 150)
        + make_cluster(48, 2.3, 0.3, 200)
        + make_cluster(-16, 180, 0.2, 60)
    )
    points += [(5.0, wrap_longitude(170 + 0.3 * step)) for step in range(70)]
    points += [(rng.uniform(-90, -89.4), rng.uniform(-180, 180)) for _ in range(40)]
    points += [(rng.uniform(-80, 80), rng.uniform(-180, 180)) for _ in range(30)]
    rng.shuffle(points)

    data_dir = str(tmp_path_factory.mktemp("crowded"))
    append_parquet_file(
        LOCATIONS.path(data_dir),
        LOCATIONS.schema,
        [place(f"P{i}", *point) for i, point in enumerate(points)],
    )
    readings = [
        observation(
            f"P{i}",
            at(hour),
            latitude=float(lat),
            longitude=lon,
            temperature_c=rng.randrange(30) / 2,
        )
        for i, (lat, lon) in enumerate(points)
        for hour in rng.sample(range(3), 2)
    ]
    append_parquet_file(HISTORY.path(data_dir), HISTORY.schema, readings)
    return data_dir


def test_nearest_locations_match_sql_in_dense_and_sparse_areas(spark, crowded_dir):
    assert_matches_sql(
        nearest_locations(spark, crowded_dir),
        load_sql_spec("nearest_locations"),
        crowded_dir,
    )


def test_site_pairs_within_radius_match_sql_in_dense_areas(spark, crowded_dir):
    expected_sql = f"FROM ({load_sql_spec('site_distances')}) WHERE name < neighbour AND distance_km <= 25"
    pairs = find_site_pairs(catalog_sites(LOCATIONS.read(spark, crowded_dir)), 25.0)
    assert_rows_equal(pairs, to_tuples(run_sql(expected_sql, crowded_dir)))


@pytest.mark.parametrize("points_per_cell", [4, 10_000])
def test_clusters_and_buddy_check_are_independent_of_partitioning(
    spark, crowded_dir, points_per_cell
):
    clusters = cluster_sites(
        LOCATIONS.read(spark, crowded_dir), points_per_cell=points_per_cell
    )
    assert_matches_sql(clusters, load_sql_spec("location_clusters"), crowded_dir)
    buddies = check_against_buddies(
        HISTORY.read(spark, crowded_dir), cities_per_task=points_per_cell
    )
    assert_matches_sql(
        buddies.drop("event_time"), load_sql_spec("buddy_check"), crowded_dir
    )


def test_buddy_check_shuffle_scales_linearly_with_city_density(spark):
    rng = random.Random(6)
    points = [(rng.uniform(0, 1.8), rng.uniform(9, 10.8)) for _ in range(4_000)]
    readings = [
        observation(f"C{i}", latitude=lat, longitude=lon)
        for i, (lat, lon) in enumerate(points)
    ]
    small_count, large_count = (
        count_shuffled_rows(
            check_against_buddies(make_history_df(spark, readings[:size]))
        )
        for size in (2_000, 4_000)
    )
    assert 2_000 < small_count and large_count < 2.2 * small_count


@pytest.mark.parametrize("crowd", [0, 300])
def test_buddy_check_shuffles_each_reading_about_once_regardless_of_tile_overlap(
    spark, crowd
):
    rng = random.Random(7)
    points = [(rng.uniform(-60, 60), rng.uniform(-180, 180)) for _ in range(3_000)] + [
        (1.0, 1.0)
    ] * crowd
    readings = [
        observation(f"C{i}", latitude=lat, longitude=lon)
        for i, (lat, lon) in enumerate(points)
    ]
    result = check_against_buddies(
        make_history_df(spark, readings), cities_per_task=200
    )
    assert len(readings) <= count_shuffled_rows(result) < 1.6 * len(readings)


@pytest.mark.parametrize("repeats", [0, 3_000])
def test_latest_per_hour_uses_one_shuffle_and_deduplicates_hot_keys_map_side(
    spark, repeats
):
    duplicates = [
        observation("Flooding", ingestion_time=at(seconds=second))
        for second in range(repeats)
    ]
    history = make_history_df(
        spark, duplicates + [observation(f"C{i}") for i in range(500)]
    )
    with session_setting(spark, ADVISORY_SIZE, "19k"):
        assert (
            500
            <= count_shuffled_rows(_get_latest_per_hour(history, compacted=False))
            < 520
        )


@pytest.mark.parametrize("cities_per_task", [100, 10_000])
def test_buddies_are_found_across_sparse_and_dense_region_boundaries(
    spark, tmp_path, cities_per_task
):
    rng = random.Random(8)
    # Four regions meet at (0, 0). The dense cluster to the north-east falls entirely within one of them.
    points = [(rng.uniform(-0.8, 0.8), rng.uniform(-0.8, 0.8)) for _ in range(80)]
    points += [(rng.uniform(0.6, 1), rng.uniform(0.6, 1)) for _ in range(150)]
    readings = [
        observation(
            f"C{i}", latitude=lat, longitude=lon, temperature_c=rng.randrange(30) / 2
        )
        for i, (lat, lon) in enumerate(points)
    ]
    append_parquet_file(HISTORY.path(tmp_path), HISTORY.schema, readings)
    result = check_against_buddies(
        HISTORY.read(spark, tmp_path), cities_per_task=cities_per_task
    )
    assert_matches_sql(
        result.drop("event_time"), load_sql_spec("buddy_check"), str(tmp_path)
    )


@pytest.mark.parametrize(("repeats", "cities_per_task"), [(0, 100), (2, 100), (2, 2)])
def test_buddies_include_null_cities_but_exclude_retracted_and_duplicate_readings(
    spark, repeats, cities_per_task
):
    base_rows = [
        observation(city, temperature_c=float(i))
        for i, city in enumerate((None, "", "A", "B"))
    ]
    edge_case_rows = [
        observation("A", at(0.5), temperature_c=20.0),
        observation("A", at(0.5), temperature_c=NAN, ingestion_time=at(2)),
        observation("B", at(0.5), latitude=None),
        observation("C", temperature_c=None),
    ]
    null_time_rows = [row | {"event_time": None} for row in base_rows]
    history = make_history_df(
        spark, (base_rows + edge_case_rows + null_time_rows) * repeats
    )
    expected_medians = {"": 2.0, "A": 1.0, "B": 1.0} if repeats else {}
    result = check_against_buddies(history, cities_per_task=cities_per_task)
    assert_rows_equal(
        result.select("city", "hour_start", "buddies", "buddy_median_c"),
        [
            (city, hour, 3, median)
            for city, median in expected_medians.items()
            for hour in (at(0), None)
        ],
    )


def test_dense_cluster_pairs_are_distributed_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    pairs = find_site_pairs(
        session.range(2_000).selectExpr("string(id) AS name", "1D AS lat", "2D AS lon"),
        50.0,
    )
    partition_sizes = [
        count
        for _, count in to_tuples(
            pairs.withColumn("task", spark_partition_id()).groupBy("task").count()
        )
    ]
    assert sum(partition_sizes) == 1_999_000 and max(partition_sizes) < 300_000


def test_dense_cluster_with_remote_site_is_split_into_bounded_regions(spark):
    sites = spark.range(4_096).selectExpr(
        "if(id = 0, -60, 48 + id % 64 / 99) AS lat", "2 + id div 64 / 99 AS lon"
    )
    cartesian_sites = sites.withColumns(cartesian_km("lat", "lon"))
    site_regions = cartesian_sites.select(
        explode(Regions.dividing(cartesian_sites).within("0")).alias("region")
    )
    region_sizes = [
        size for _, size in to_tuples(site_regions.groupBy("region").count())
    ]
    assert sum(region_sizes) == 4_096 and max(region_sizes) <= 3 * SITES_PER_REGION


def reference_station_thinning(data_dir):
    counts_sql = f"""SELECT name, count(DISTINCT event_time) AS n FROM ({load_sql_spec("sites")})
        LEFT JOIN observation_history ON city = name GROUP BY name ORDER BY n DESC, name"""
    distances, selected = defaultdict(dict), set()
    pairs_sql = f"FROM ({load_sql_spec('site_distances')}) WHERE distance_km <= 25"
    for name, neighbour, km in to_tuples(run_sql(pairs_sql, data_dir)):
        distances[name][neighbour] = km
    ranked_sites = to_tuples(run_sql(counts_sql, data_dir))
    for name, _ in ranked_sites:
        if selected.isdisjoint(distances[name]):
            selected.add(name)
            distances[name][name] = 0.0
    for name, reading_count in ranked_sites:
        _, nearest_selected, km = min(
            (round(km, 6), other, km)
            for other, km in distances[name].items()
            if other in selected
        )
        yield name, reading_count, name in selected, nearest_selected, km


@pytest.mark.parametrize(
    ("folder", "contenders"),
    [("crowded_dir", 2), ("awkward_dir", 32), ("data_dir", 32)],
)
def test_thinning_matches_sequential_greedy_reference(
    spark, request, folder, contenders
):
    data_dir = request.getfixturevalue(folder)
    thinned = thin_sites(
        LOCATIONS.read(spark, data_dir),
        HISTORY.read(spark, data_dir),
        contenders_per_cell=contenders,
    )
    assert_rows_equal(thinned, reference_station_thinning(data_dir))


def test_dense_cluster_is_covered_without_enumerating_pairs(spark):
    dense_sites = spark.range(5_000).selectExpr(
        "10 + id % 71 * 1e-4 AS lat", "20 + id div 71 * 1e-4 AS lon"
    )
    assert find_neighbourhoods(dense_sites, 40.0).cover.count() <= 8 * 5_000


def test_rain_systems_are_independent_of_graph_partitioning(spark, data_dir):
    systems = find_rain_systems(HISTORY.read(spark, data_dir), edges_per_task=200)
    assert_matches_sql(systems, load_sql_spec("rain_systems"), data_dir)


def test_two_storms_are_tracked_with_their_speed_and_heading(spark):
    def get_centres(hour):
        """Return both storm centres: one moving east across the date line at 50 km/h, one north at 30 km/h."""
        return [
            (0.0, 177 + 50 * hour / KM_PER_DEGREE),
            (-2 + 30 * hour / KM_PER_DEGREE, 198.0),
        ]

    def compute_pressure(lat, lon, hour):
        return round(
            1015
            - sum(
                45 * math.exp(-(math.dist((lat, lon), c) ** 2) / 6)
                for c in get_centres(hour)
            )
        )

    stations = [
        (lat + 0.5, lon + 0.5) for lat in range(-6, 6) for lon in range(172, 203)
    ]
    readings = [
        observation(
            f"S{i}",
            at(hour),
            latitude=lat,
            longitude=wrap_longitude(lon),
            pressure_hpa=compute_pressure(lat, lon, hour),
        )
        for i, (lat, lon) in enumerate(stations)
        for hour in np.arange(-14.75 + i % 4 / 4, 27, 1.5)
    ]
    faulty_reading = observation(
        "Faulty", at(3), latitude=1.0, longitude=-170.0, pressure_hpa=0
    )
    tracks = defaultdict(list)
    for fix in to_dicts(
        track_storms(make_history_df(spark, [*readings, faulty_reading])).orderBy("fix")
    ):
        if at(0) <= fix["observed_at"] <= at(12):
            tracks[fix["track_id"]].append(fix)

    northward, eastward = sorted(
        tracks.values(), key=lambda track: track[0]["latitude"]
    )
    for storm_index, (track, speed, heading) in enumerate(
        [(eastward, 50, 90), (northward, 30, 0)]
    ):
        assert [fix["observed_at"] for fix in track] == [at(hour) for hour in range(13)]
        assert all(fix["speed_kmh"] == pytest.approx(speed, rel=0.05) for fix in track)
        assert all(
            abs(wrap_longitude(fix["heading_deg"] - heading)) < 10 for fix in track
        )
        for hour, fix in enumerate(track):
            assert (
                math.dist(
                    (fix["latitude"], fix["longitude"] % 360),
                    get_centres(hour)[storm_index],
                )
                < 0.15
            )


def simulate_low_pressure_readings(stations, speed, heading):
    """Yield noisy periodic readings of a low-pressure system that passes 30 N, 180 E at hour 40.

    ``stations`` holds ``(x, y)`` offsets in km from that point.
    """
    rng = random.Random(7)
    for station_id, (x, y) in enumerate(stations):
        lat = 30 + y / KM_PER_DEGREE
        bias = rng.gauss(0, 2)
        interval_hours = rng.choice([1, 1, 1, 2, 3, 3, 6, 12])
        lon = wrap_longitude(180 + x / KM_PER_DEGREE / math.cos(math.radians(lat)))
        for hour in np.arange(
            rng.randrange(4 * interval_hours) / 4, 80, interval_hours
        ):
            centre = [
                (hour - 40) * speed * trig_fn(math.radians(heading))
                for trig_fn in (math.sin, math.cos)
            ]
            pressure = (
                1014
                + bias
                + rng.gauss(0, 0.4)
                - 28 * math.exp(-((math.dist((x, y), centre) / 420) ** 2))
            )
            yield observation(
                f"S{station_id}",
                at(hour),
                latitude=lat,
                longitude=lon,
                pressure_hpa=round(pressure),
            )


@pytest.mark.parametrize(("speed", "heading"), [(45, 75), (28, 140)])
def test_storm_is_tracked_across_small_station_clusters(spark, speed, heading):
    rng = random.Random(8)
    east = math.sin(math.radians(heading))
    north = math.cos(math.radians(heading))
    cluster_centres = [
        (km * east + offset * north, km * north - offset * east)
        for km, offset in ((-600, 90), (0, -60), (550, 40))
    ]
    stations = [
        (rng.gauss(x, 20), rng.gauss(y, 20))
        for x, y in cluster_centres
        for _ in range(20)
    ]
    fixes = to_dicts(
        track_storms(
            make_history_df(
                spark, simulate_low_pressure_readings(stations, speed, heading)
            )
        )
    )
    assert len({fix["track_id"] for fix in fixes}) == 1 and len(fixes) >= 15
    assert all(fix["speed_kmh"] == pytest.approx(speed, rel=0.25) for fix in fixes)
    assert all(abs(wrap_longitude(fix["heading_deg"] - heading)) < 30 for fix in fixes)


def test_collinear_or_colocated_stations_give_null_speed_and_heading(spark):
    stations = [(-900 + 20 * step, 15 * step) for step in range(15)] + [(600, 0)] * 15
    fixes = to_dicts(
        track_storms(
            make_history_df(spark, simulate_low_pressure_readings(stations, 45, 90))
        )
    )
    assert len({fix["track_id"] for fix in fixes}) == 2
    assert {(fix["speed_kmh"], fix["heading_deg"]) for fix in fixes} == {(None, None)}


@pytest.mark.parametrize("job", [storm_tracks, mesh_storm_tracks])
def test_sample_data_storms_move_mostly_east_at_plausible_speeds(spark, data_dir, job):
    fixes = to_dicts(job(spark, data_dir))
    assert len({(fix["track_id"], fix["observed_at"]) for fix in fixes}) == len(fixes)
    fixes_with_speed = [fix for fix in fixes if fix["speed_kmh"] is not None]
    assert 20 <= statistics.median(fix["speed_kmh"] for fix in fixes_with_speed) <= 70
    assert (
        statistics.mean(0 < fix["heading_deg"] < 180 for fix in fixes_with_speed) > 0.7
    )


def test_homogenize_corrects_sensor_shifts_and_preserves_regional_weather(spark):
    rng = random.Random(5)
    names = ["Changed", "Glitch", "North", "South", "Late", "Far"]
    catalog = make_catalog_df(
        spark,
        *[
            place(name, 40 + i / 10 + 30 * (name == "Far"), 8.0)
            for i, name in enumerate(names)
        ],
    )

    def simulate_temperature(name, day, hour):
        baseline = 10 + 4 * math.sin(hour / 4) - 8 * (day >= 18)
        sensor_shift = 3 * ((day, hour) >= (10, 6)) - 5 * ((day, hour) >= (21, 18))
        bias = {"Changed": sensor_shift, "Glitch": 9 * (day == 7), "Late": 4}.get(
            name, 0
        )
        return baseline + bias + rng.gauss(0, 0.4)

    readings = [
        observation(
            name,
            at(24 * day + hour),
            temperature_c=simulate_temperature(name, day, hour),
        )
        for name in names
        for day in range(14 * (name == "Late"), 30)
        for hour in range(0, 24, 3)
    ]
    daily_rows = to_dicts(homogenize(catalog, make_history_df(spark, readings)))

    shifts = {
        (row["city"], row["shifted_at"]): row["shift_c"]
        for row in daily_rows
        if row["shift_c"]
    }
    assert shifts == pytest.approx(
        {("Changed", at(24 * 10 + 6)): 3, ("Changed", at(24 * 21 + 18)): -5}, abs=0.3
    )
    north_means = {
        row["event_date"]: row["mean_c"] for row in daily_rows if row["city"] == "North"
    }
    for row in daily_rows:
        expected = (
            north_means[row["event_date"]] - 2
            if row["city"] == "Changed"
            else row["mean_c"]
        )
        assert row["adjusted_c"] == pytest.approx(expected, abs=0.7)
        assert (row["neighbours"] == 0) == (row["city"] == "Far")


def test_homogenize_preserves_every_city_day(spark, awkward_dir):
    expected_sql = (
        f"SELECT DISTINCT city, event_date FROM ({load_sql_spec('plausible_readings')})"
    )
    assert_matches_sql(
        homogenize_series(spark, awkward_dir).select("city", "event_date"),
        expected_sql,
        awkward_dir,
    )


def test_pure_noise_has_no_change_points():
    rng = np.random.default_rng(0)
    assert not any(
        find_change_points(rng.normal(0, 0.5, num_days), ShiftRules())
        for num_days in range(200)
    )


def test_temporary_shift_has_two_change_points():
    levels = np.repeat([0.0, 4.0, 0.0], [200, 20, 300])
    assert find_change_points(
        levels + np.random.default_rng(0).normal(0, 0.5, len(levels)), ShiftRules()
    ) == [200, 220]
