"""Fit iterative estimators per city, sharding cities that are too large for one task."""

from abc import ABC, abstractmethod
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    first,
    lit,
    pandas_udf,
    pmod,
    sort_array,
    xxhash64,
)

from skyledger.operators.joins import join_lookup
from skyledger.workspace import truncate_lineage

VALUES_PER_SHARD = 1_000_000


class IterativeEstimator(ABC):
    """Base class for estimators that need only a few sums over the values in each iteration.

    The state is a named tuple of numbers whose first field is ``done``.
    """

    start: NamedTuple

    @abstractmethod
    def measure(self, values: np.ndarray, state: NamedTuple) -> np.ndarray:
        """Compute this iteration's partial sums for one shard of a city's values."""

    @abstractmethod
    def advance(self, sums: np.ndarray, state: NamedTuple) -> NamedTuple:
        """Return the next state, given one row of partial sums per shard."""

    def fit(self, values: np.ndarray) -> NamedTuple:
        """Run all iterations over values that fit in a single shard."""
        state = self.start
        while not state.done:
            state = self.advance(self.measure(values, state)[np.newaxis], state)
        return state


def fit_per_city(
    readings: DataFrame,
    column: str,
    estimator: IterativeEstimator,
    city_counts: DataFrame,
    shard_size: int = VALUES_PER_SHARD,
) -> DataFrame:
    """Fit the estimator to ``column`` for each city and return the final state fields as columns.

    ``city_counts`` gives each city's ``count`` of readings, or a cheaper upper bound. A city that fits in one
    shard is fitted in a single task. Larger cities are sharded, and each iteration then runs as a Spark job.
    """
    large_cities = truncate_lineage(
        city_counts.selectExpr("city", f"ceil(count / {shard_size}) AS shards").where(
            "shards > 1"
        )
    )
    values = collect_list(column).alias("values")
    if large_cities.isEmpty():
        final_states = _fit_within_tasks(
            readings.groupBy("city").agg(values), estimator
        )
    else:
        with_shard_counts = join_lookup(readings, large_cities, ["city"], "left")
        shard_id = pmod(xxhash64("event_time"), col("shards")).alias("shard")
        shards = truncate_lineage(
            with_shard_counts.groupBy("city", shard_id).agg(values)
        )
        final_states = _fit_within_tasks(shards.where("shard IS NULL"), estimator)
        final_states = final_states.union(
            _fit_across_tasks(shards.where("shard IS NOT NULL"), estimator)
        )
    return final_states.selectExpr(
        "city",
        *[f"state[{i}] AS {name}" for i, name in enumerate(estimator.start._fields)],
    )


def _fit_within_tasks(cities: DataFrame, estimator: IterativeEstimator) -> DataFrame:
    @pandas_udf("array<double>")
    def fit(values: pd.Series) -> pd.Series:
        return pd.Series(
            [
                np.array(estimator.fit(np.sort(city_values)), float)
                for city_values in values
            ]
        )

    return cities.select("city", fit("values").alias("state"))


def _fit_across_tasks(shards: DataFrame, estimator: IterativeEstimator) -> DataFrame:
    make_state = estimator.start._make

    @pandas_udf("array<double>")
    def compute_partial_sums(values: pd.Series, states: pd.Series) -> pd.Series:
        return pd.Series(
            [
                estimator.measure(np.sort(shard), make_state(state))
                for shard, state in zip(values, states)
            ]
        )

    @pandas_udf("array<double>")
    def update_state(sums: pd.Series, states: pd.Series) -> pd.Series:
        next_states = (
            estimator.advance(np.stack(shard_sums), make_state(state))
            for shard_sums, state in zip(sums, states)
        )
        return pd.Series([np.array(state, float) for state in next_states])

    shards = truncate_lineage(shards)
    initial_state = lit([float(value) for value in estimator.start])
    states = truncate_lineage(
        shards.select("city").distinct().withColumn("state", initial_state)
    )
    while not (active_states := states.where("state[0] = 0")).isEmpty():
        next_states = (
            join_lookup(shards, active_states, ["city"])
            .select(
                "city", "state", compute_partial_sums("values", "state").alias("sums")
            )
            .groupBy("city")
            .agg(
                first("state").alias("state"),
                sort_array(collect_list("sums")).alias("sums"),
            )
            .select("city", update_state("sums", "state").alias("state"))
        )
        states = truncate_lineage(
            states.where("state[0] != 0").union(next_states).hint("rebalance")
        )
    return states
