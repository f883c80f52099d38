"""Detect low-pressure centres and track them hourly.

Station clusters are often much smaller than a low, so the observed pressure minimum barely moves as one passes.
Velocity is instead estimated from trough passage times at each station: their spatial gradient points in the
direction of travel, and its magnitude is the inverse of the speed.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, cos, count, expr, radians, row_number, sin

from skyledger.functions.geo import bearing_deg, destination_point
from skyledger.functions.utc import HOUR_S
from skyledger.operators.components import with_component
from skyledger.operators.proximity import join_nearby
from skyledger.plans.spatial.cells import encode_cell_id
from skyledger.plans.spatial.troughs import find_trough_passages
from skyledger.sources.tables import HISTORY, MESH_PRESSURES
from skyledger.workspace import truncate_lineage

# Hours either side of a passage in which it is used for centre detection and velocity estimation, respectively.
_DETECTION_WINDOW_HOURS = 2
_TIMING_WINDOW_HOURS = 8
# Single-sample timing error. Regularizes the residual variance, which can be low by chance with few stations.
_PRIOR_ERROR_H = 0.7
_PRIOR_STATIONS = 2
_MIN_STATIONS = 4


@dataclass(frozen=True)
class StormRules:
    """Thresholds for storm detection, velocity estimation and tracking.

    A trough must fall below ``low_hpa`` and be at least ``min_depth_hpa`` deep. The deepest within ``radius_km`` marks
    a centre, whose velocity is fitted to stations within ``fit_km``. The fit is accepted if the relative standard error
    of speed is at most ``max_speed_error`` and the standard error of heading at most ``max_heading_error_deg``. The
    next detection must be within ``max_miss_km`` of the predicted position and at most ``max_step_hours`` later, or
    ``max_unseen_hours`` if the velocity is known. A track requires at least ``min_fixes`` detections.
    """

    low_hpa: float = 1005.0
    min_depth_hpa: float = 4.0
    radius_km: float = 500.0
    fit_km: float = 300.0
    max_speed_error: float = 0.2
    max_heading_error_deg: float = 15.0
    max_miss_km: float = 300.0
    max_step_hours: int = 3
    max_unseen_hours: int = 24
    min_fixes: int = 3


def find_deepest_cells(
    passages: DataFrame, rules: StormRules = StormRules()
) -> DataFrame:
    """Return the one-degree cells that are local maxima of trough depth in each ``hour``, keyed by ``node``."""
    cells = truncate_lineage(
        _explode_nearby_hours(passages, _DETECTION_WINDOW_HOURS)
        .groupBy(
            "hour", encode_cell_id("hour", "floor(lat)", "floor(lon)").alias("node")
        )
        .agg(
            expr("min(struct(lat, lon)) AS place"),
            expr("round(avg(depth_hpa), 6) AS depth_hpa"),
        )
        .select("hour", "node", "place.*", "depth_hpa")
    )
    return (
        join_nearby(cells, cells, rules.radius_km, ["hour"])
        .groupBy("hour", "node", "lat", "lon")
        .agg(
            expr(
                "bool_and((depth_hpa, node) >= (other.depth_hpa, other.node)) AS is_deepest"
            )
        )
        .filter("is_deepest")
        .drop("is_deepest")
    )


def locate_centres(passages: DataFrame, rules: StormRules = StormRules()) -> DataFrame:
    """Estimate the centre near each deepest cell, with velocity ``east_kmh, north_kmh`` if the fit is reliable.

    Fits a plane to the passage times by weighted least squares. The slope is uncertain if stations are too few, too
    close or collinear. The centre is the depth- and time-weighted centroid of the passages, extrapolated by velocity.
    """
    bearing_rad = radians(bearing_deg("other.lat", "other.lon", "lat", "lon"))
    cells = find_deepest_cells(passages, rules)
    fit_points = join_nearby(
        _explode_nearby_hours(passages, _TIMING_WINDOW_HOURS),
        cells,
        rules.fit_km,
        ["hour"],
    ).withColumns(
        {
            "x": col("distance_km") * sin(bearing_rad),
            "y": col("distance_km") * cos(bearing_rad),
            "t": expr("passed_h - hour"),
            "nearness": expr(
                f"pow(depth_hpa, 4) * exp(-pow((passed_h - hour) / {_DETECTION_WINDOW_HOURS}, 2) / 2)"
            ),
        }
    )
    cross_products = [
        f"sum(samples * {a} * {b}) - sum(samples * {a}) * sum(samples * {b}) / sum(samples) AS {a}{b}"
        for a, b in ("xx", "xy", "yy", "xt", "yt", "tt")
    ]
    weighted_means = [
        f"sum(nearness * {name}) / sum(nearness) AS {name}"
        for name in (*"xyt", "pressure_hpa", "depth_hpa")
    ]
    fit_stats = fit_points.groupBy("hour", "other.node", "other.lat", "other.lon").agg(
        count("*").alias("stations"), *map(expr, cross_products + weighted_means)
    )
    position = destination_point(
        "lat", "lon", "x - t * coalesce(east_kmh, 0)", "y - t * coalesce(north_kmh, 0)"
    )
    return _with_motion(fit_stats, rules).withColumns(position).drop("x", "y", "t")


def link_centres(centres: DataFrame, rules: StormRules = StormRules()) -> DataFrame:
    """Return edges ``a, b`` from centres to their successors: mutual best matches by time gap, then distance."""
    max_gap_hours = (
        f"if(east_kmh IS NULL, {rules.max_step_hours}, {rules.max_unseen_hours})"
    )
    predicted_position = destination_point(
        "lat", "lon", "step * coalesce(east_kmh, 0)", "step * coalesce(north_kmh, 0)"
    )
    predictions = centres.selectExpr(
        "*", f"explode(sequence(1, {max_gap_hours})) AS step"
    )
    predictions = predictions.withColumns(
        {"hour": expr("hour + step"), **predicted_position}
    )
    candidates = join_nearby(predictions, centres, rules.max_miss_km, ["hour"])
    candidates = candidates.selectExpr(
        "node AS a", "other.node AS b", "step", "distance_km"
    )
    rank_columns = {
        f"choice_of_{endpoint}": row_number().over(
            Window.partitionBy(endpoint).orderBy("step", "distance_km", other)
        )
        for endpoint, other in (("a", "b"), ("b", "a"))
    }
    return (
        candidates.withColumns(rank_columns)
        .filter("choice_of_a = 1 AND choice_of_b = 1")
        .select("a", "b")
    )


def track_storms(history: DataFrame, rules: StormRules = StormRules()) -> DataFrame:
    """Return one row per storm and hour detected. Speed and heading are null where the fit is unreliable.

    If a low passes outside the network, its centre is projected onto a line through the stations.
    """
    passages = truncate_lineage(
        find_trough_passages(history, rules.min_depth_hpa).filter(
            col("pressure_hpa") < rules.low_hpa
        )
    )
    centres = truncate_lineage(locate_centres(passages, rules))
    # A track has at most one detection per hour.
    track_window = Window.partitionBy("component").orderBy("hour")
    full_track_window = track_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        with_component(centres, link_centres(centres, rules))
        .withColumns(
            {
                "track_id": F.min("node").over(full_track_window),
                "fixes": count("*").over(full_track_window),
                "fix": row_number().over(track_window),
            }
        )
        .filter(col("fixes") >= rules.min_fixes)
        .selectExpr(
            "track_id",
            "fix",
            f"timestamp_seconds(hour * {HOUR_S}) AS observed_at",
            "lat AS latitude",
            "lon AS longitude",
            "pressure_hpa",
            "depth_hpa",
            "stations",
            "hypot(east_kmh, north_kmh) AS speed_kmh",
            "hypot(east_kmh, north_kmh) * speed_error AS speed_error_kmh",
            "pmod(degrees(atan2(east_kmh, north_kmh)), 360) AS heading_deg",
        )
    )


def storm_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate low-pressure centres hour by hour and link them into tracks with speed and heading."""
    return track_storms(HISTORY.read(spark, data_dir))


def mesh_storm_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track low-pressure systems across the barometer mesh, which is wide enough to cover their full extent."""
    return track_storms(MESH_PRESSURES.read(spark, data_dir))


def _explode_nearby_hours(passages: DataFrame, hours: int) -> DataFrame:
    nearest_hour = "bigint(rint(passed_h))"
    return passages.selectExpr(
        "*",
        f"explode(sequence({nearest_hour} - {hours}, {nearest_hour} + {hours})) AS hour",
    )


def _with_motion(fit_stats: DataFrame, rules: StormRules) -> DataFrame:
    """Add velocity from the slope ``sx, sy`` (h/km) if its along- and cross-track standard errors are acceptable."""
    regularized_rss = (
        f"greatest(tt - sx * xt - sy * yt, 0) + {_PRIOR_STATIONS * _PRIOR_ERROR_H**2}"
    )
    variance_scale = (
        f"try_divide({regularized_rss}, (stations - 3 + {_PRIOR_STATIONS}) * spread)"
    )
    along_track = "sx * sx * yy - 2 * sx * sy * xy + sy * sy * xx"
    cross_track = "sy * sy * yy + 2 * sx * sy * xy + sx * sx * xx"
    is_reliable = f"""stations >= {_MIN_STATIONS} AND spread > 0 AND steepness > 0
        AND speed_error <= {rules.max_speed_error}
        AND sqrt({variance_scale} * ({cross_track})) <= steepness * radians({rules.max_heading_error_deg})"""
    return (
        fit_stats.selectExpr("*", "xx * yy - xy * xy AS spread")
        .selectExpr(
            "*",
            "try_divide(yy * xt - xy * yt, spread) AS sx",
            "try_divide(xx * yt - xy * xt, spread) AS sy",
        )
        .selectExpr("*", "sx * sx + sy * sy AS steepness")
        .selectExpr(
            "*",
            f"try_divide(sqrt({variance_scale} * ({along_track})), steepness) AS speed_error",
        )
        .selectExpr("*", f"if({is_reliable}, 1 / steepness, NULL) AS squared_kmh")
        .selectExpr(
            *fit_stats.columns,
            "sx * squared_kmh AS east_kmh",
            "sy * squared_kmh AS north_kmh",
            "speed_error",
        )
    )
