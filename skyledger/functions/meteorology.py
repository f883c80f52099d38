"""Standard formulas for dew point, apparent temperature and wind direction."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, floor, get, lit, log, pmod, when

COMPASS_SECTORS = ("N", "NE", "E", "SE", "S", "SW", "W", "NW")

# Constants of the Magnus formula for vapour pressure over water.
_MAGNUS_HPA = 6.112
_MAGNUS_SLOPE = 17.62
_MAGNUS_OFFSET_C = 243.12


def dew_point_c(temperature_c: Column, humidity_pct: Column) -> Column:
    """Return the dew point, or null unless humidity is between 1 and 100."""
    exponent = _magnus_exponent(temperature_c, humidity_pct)
    return _MAGNUS_OFFSET_C * exponent / (_MAGNUS_SLOPE - exponent)


def humidex(temperature_c: Column, humidity_pct: Column) -> Column:
    """Return the humidex (apparent temperature of humid air), or null unless humidity is between 1 and 100."""
    vapour_pressure_hpa = _MAGNUS_HPA * exp(
        _magnus_exponent(temperature_c, humidity_pct)
    )
    return temperature_c + (vapour_pressure_hpa - 10) * 5 / 9


def wind_chill_c(temperature_c: Column, wind_speed_ms: Column) -> Column:
    """Return the wind chill, or null outside the formula's valid range (up to 10 degrees and above 4.8 km/h)."""
    speed_kmh = 3.6 * wind_speed_ms
    chill = (
        13.12
        + 0.6215 * temperature_c
        + (0.3965 * temperature_c - 11.37) * F.pow(speed_kmh, 0.16)
    )
    return when(
        (temperature_c <= 10) & (speed_kmh > 4.8) & (speed_kmh < float("inf")), chill
    )


def compass_sector(direction_deg: Column) -> Column:
    """Return the nearest of the eight compass points."""
    sector_index = pmod(floor(direction_deg / 45 + 0.5), len(COMPASS_SECTORS))
    return get(lit(list(COMPASS_SECTORS)), sector_index.cast("int"))


def _magnus_exponent(temperature_c: Column, humidity_pct: Column) -> Column:
    saturation = _MAGNUS_SLOPE * temperature_c / (_MAGNUS_OFFSET_C + temperature_c)
    return when(humidity_pct.between(1, 100), log(humidity_pct / 100) + saturation)
