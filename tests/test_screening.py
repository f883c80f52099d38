"""Tests for the shuffle cost of screening the history. All locations and readings are synthetic."""

from skyledger.plans.quality.screening import screen_readings
from tests.support.compare import assert_rows_equal
from tests.support.plans import session_setting, count_shuffled_rows
from tests.support.rows import at, make_history_df, observation


def test_quality_checks_do_not_repeat_deduplication_shuffle(spark):
    temperatures = [
        30.0 if hour == 50 else 9.0 if 100 <= hour < 110 else float(hour % 5)
        for hour in range(1_000)
    ]
    rows = [
        observation("Nowhere", at(hour), temperature_c=c, latitude=None)
        for hour, c in enumerate(temperatures)
    ]
    history = make_history_df(spark, rows + rows[45:55])
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        screened = screen_readings(history)
        # Expect one shuffle of the full rows and one for spike detection.
        # Readings without coordinates are not assigned to a map tile.
        assert count_shuffled_rows(screened) < 2.5 * len(rows)
    assert_rows_equal(
        screened.groupBy("flags").count(), [("", 989), ("spike", 1), ("stuck", 10)]
    )
