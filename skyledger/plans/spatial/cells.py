"""Grid cells spanning one hour and one degree of latitude and longitude."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def encode_cell_id(hour: str, lat: str, lon: str) -> Column:
    """Encode three integer SQL expressions as one cell ID that sorts by hour, latitude and longitude.

    Longitude wraps around at the date line, whereas a latitude just beyond a pole gives an ID that matches no cell.
    """
    return expr(f"(({hour}) * 200 + ({lat}) + 100) * 360 + pmod(({lon}) + 180, 360)")
