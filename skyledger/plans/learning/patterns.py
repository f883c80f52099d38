"""Unsupervised learning: climate clustering and principal component analysis (PCA) of the measures."""

import itertools

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, count, lit, stddev_pop

from skyledger.functions.measures import is_plausible, stable_mean
from skyledger.operators.readings import deduplicate_readings
from skyledger.schemas import DOUBLE, INT, STRING, build_schema
from skyledger.sources.folders import empty_dataframe
from skyledger.sources.tables import HISTORY
from skyledger.workspace import truncate_lineage

PCA_MEASURES = (
    "temperature_c",
    "humidity_pct",
    "pressure_hpa",
    "wind_speed_ms",
    "cloud_cover_pct",
)

_LOADING_SCHEMA = build_schema(
    component=INT, measure=STRING, loading=DOUBLE, variance_share=DOUBLE
)
_CLIMATE_FEATURES = ("mean_c", "stddev_c", "mean_humidity_pct", "mean_wind_ms")
_SEEDS = range(1, 21)


def cluster_climates(
    history: DataFrame, max_clusters: int = 5, min_readings: int = 24
) -> DataFrame:
    """Return four climate features per city and a ``cluster_id`` from k-means on the standardised features.

    The number of clusters is ``max_clusters``, capped at the number of distinct feature vectors. No cluster is empty.
    """
    city_stats = truncate_lineage(
        _filter_plausible_readings(
            history, "temperature_c", "humidity_pct", "wind_speed_ms"
        )
        .groupBy("city")
        .agg(
            count("*").alias("readings"),
            stable_mean("temperature_c").alias("mean_c"),
            stddev_pop("temperature_c").alias("stddev_c"),
            avg("humidity_pct").alias("mean_humidity_pct"),
            stable_mean("wind_speed_ms").alias("mean_wind_ms"),
        )
        .filter(col("readings") >= min_readings)
        .drop("readings")
    )
    num_clusters = len(
        city_stats.select(*_CLIMATE_FEATURES).distinct().take(max_clusters)
    )
    if num_clusters <= 1:
        return city_stats.withColumn("cluster_id", lit(0))

    city_features = _with_standardised_features(city_stats)
    # K-means occasionally produces an empty cluster, so retry with a different seed.
    for seed in _SEEDS:
        model = KMeans(
            k=num_clusters, seed=seed, maxIter=500, tol=1e-3, predictionCol="cluster_id"
        ).fit(city_features)
        if np.count_nonzero(model.summary.clusterSizes) == num_clusters:
            return model.transform(city_features).drop("features")
    raise RuntimeError(
        f"K-means found fewer than {num_clusters} clusters from every start."
    )


def compute_principal_components(history: DataFrame) -> DataFrame:
    """Return the eigenvectors of the ``PCA_MEASURES`` correlation matrix, by descending explained variance.

    Each component's sign makes its largest-magnitude loading positive. The result is empty if any measure is
    constant. Spark computes the covariances in one pass; only the 5x5 matrix is decomposed on the driver.
    """
    num_measures = len(PCA_MEASURES)
    pairs = itertools.combinations_with_replacement(PCA_MEASURES, 2)
    all_vary, *covariances = (
        _filter_plausible_readings(history, *PCA_MEASURES)
        .selectExpr(
            " AND ".join(
                f"min({measure}) < max({measure})" for measure in PCA_MEASURES
            ),
            *[f"covar_pop({a}, {b})" for a, b in pairs],
        )
        .first()
    )
    if not all_vary:
        return empty_dataframe(history.sparkSession, _LOADING_SCHEMA)

    cov_matrix = np.zeros((num_measures, num_measures))
    cov_matrix[np.triu_indices(num_measures)] = covariances
    stddevs = np.sqrt(cov_matrix.diagonal())
    eigenvalues, eigenvectors = np.linalg.eigh(
        cov_matrix / np.outer(stddevs, stddevs), UPLO="U"
    )
    loadings = [
        (component, measure, loading, max(variance, 0.0) / num_measures)
        for component, (variance, vector) in enumerate(
            zip(eigenvalues[::-1], eigenvectors.T[::-1]), start=1
        )
        for measure, loading in zip(
            PCA_MEASURES, vector * np.sign(max(vector, key=abs))
        )
    ]
    return history.sparkSession.createDataFrame(
        pa.table(list(zip(*loadings)), names=_LOADING_SCHEMA.names), _LOADING_SCHEMA
    )


def climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cities with similar weather into five climate types."""
    return cluster_climates(HISTORY.read(spark, data_dir))


def weather_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the principal components of temperature, humidity, pressure, wind and cloud cover."""
    return compute_principal_components(HISTORY.read(spark, data_dir))


def _filter_plausible_readings(history: DataFrame, *measures: str) -> DataFrame:
    readings = deduplicate_readings(history, *measures)
    for measure in measures:
        readings = readings.filter(is_plausible(measure))
    return readings


def _with_standardised_features(city_stats: DataFrame) -> DataFrame:
    moments = city_stats.agg(
        *[array(avg(name), stddev_pop(name)) for name in _CLIMATE_FEATURES]
    ).first()
    scaled = [
        (col(name) - mean) / stddev if stddev > 1e-12 else lit(0.0)
        for name, (mean, stddev) in zip(_CLIMATE_FEATURES, moments)
    ]
    return city_stats.withColumn("features", array_to_vector(array(*scaled)))
