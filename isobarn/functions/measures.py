"""Range and unit consistency checks for weather measures."""

from typing import NamedTuple

# Physically plausible (min, max) for each measure, inclusive.
PLAUSIBLE_RANGES = {
    "humidity": (0, 100),
    "cloud": (0, 100),
    "chance_of_rain": (0, 100),
    "chance_of_snow": (0, 100),
    "moon_illumination": (0, 100),
    "temp_c": (-90, 60),
    "wind_kph": (0, 500),
    "gust_kph": (0, 500),
    "precip_mm": (0, 500),
    "wind_degree": (0, 360),
    "latitude": (-90, 90),
    "longitude": (-180, 180),
}


def is_plausible(*measures: str) -> str:
    """Check that all measures are in range; null if any is null and none is out of range."""
    ranges = {name: PLAUSIBLE_RANGES[name] for name in measures}
    return "({})".format(
        " AND ".join(
            f"{name} >= {low} AND {name} <= {high}"
            for name, (low, high) in ranges.items()
        )
    )


class UnitPair(NamedTuple):
    """Columns for one measure in two units: `converted` should equal `factor * base + offset` within `allowance`.

    The numbers are decimal strings so that the comparison is exact.
    """

    converted: str
    base: str
    factor: str
    allowance: str
    offset: str = "0"

    @property
    def mismatch(self) -> str:
        """SQL predicate that is true if the columns disagree by more than the tolerance; null if either is null."""
        return f"abs({self.converted} - ({self.factor} * {self.base} + {self.offset})) > {self.allowance}"


# The tolerances account for the API rounding both columns.
UNIT_PAIRS = {
    **{
        name: UnitPair(
            f"{name}_f", f"{name}_c", factor="1.8", offset="32", allowance="0.2"
        )
        for name in ("temp", "dewpoint", "feelslike", "heatindex", "windchill")
    },
    "wind": UnitPair("wind_kph", "wind_mph", factor="1.609344", allowance="0.2"),
    "gust": UnitPair("gust_kph", "gust_mph", factor="1.609344", allowance="0.2"),
    "precip": UnitPair("precip_mm", "precip_in", factor="25.4", allowance="0.2"),
    "pressure": UnitPair(
        "pressure_mb", "pressure_in", factor="33.8639", allowance="0.5"
    ),
    "vis": UnitPair("vis_km", "vis_miles", factor="1.609344", allowance="1"),
}
