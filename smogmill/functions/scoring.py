"""Air quality index (AQI) scoring from seven pollutant sub-indices, and AQI display bands.

`value_columns` lists seven column names in `POLLUTANTS` order. Null and 0 both mean that the sensor
reported no value.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, when

from smogmill.schema import POLLUTANTS, VALUES


class Band(NamedTuple):
    """An AQI range with an inclusive `upper` bound, which is None for the last, unbounded band."""

    upper: int | None
    color: str


# The dashboard's bands and colours. Values above 400 reuse the light green of 51 to 100; pass
# custom bands to `color` to override this.
BANDS = (
    Band(50, "#00B150"),
    Band(100, "#96CD5D"),
    Band(150, "#FFFF00"),
    Band(200, "#FFBF00"),
    Band(250, "#FF0000"),
    Band(400, "#771A83"),
    Band(None, "#96CD5D"),
)

RED_BAND_THRESHOLD = 200
MIN_REQUIRED_GASES = 2
MIN_SUFFICIENCY = 1 + MIN_REQUIRED_GASES


def build_scoring_sql(value_columns: Sequence[str] = VALUES) -> dict[str, str]:
    """Build the scoring SQL shared by the column functions below and the SQL functions."""
    coalesced = {
        p: f"coalesce(`{name}`, 0)"
        for p, name in zip(POLLUTANTS, value_columns, strict=True)
    }
    largest = f"greatest({', '.join(coalesced.values())})"
    label_cases = " ".join(
        f"WHEN {value} THEN '{p.label}'" for p, value in coalesced.items()
    )
    n_particles = " + ".join(
        f"int({value} > 0)" for p, value in coalesced.items() if p.is_particle
    )
    n_gases = " + ".join(
        f"int({value} <> 0)" for p, value in coalesced.items() if not p.is_particle
    )
    sufficiency_score = (
        f"least({n_particles}, 1) + least({n_gases}, {MIN_REQUIRED_GASES})"
    )
    return {
        "largest_value": largest,
        "prominent_pollutant": f"CASE {largest} {label_cases} END",
        "particles_reported": n_particles,
        "gases_reported": n_gases,
        "sufficiency": sufficiency_score,
        "aqi": f"if({sufficiency_score} = {MIN_SUFFICIENCY}, {largest}, 0)",
    }


def largest_value(value_columns: Sequence[str] = VALUES) -> Column:
    """Return the largest of the seven sub-indices."""
    return expr(build_scoring_sql(value_columns)["largest_value"])


def prominent_pollutant(value_columns: Sequence[str] = VALUES) -> Column:
    """Return the label of the largest sub-index, even if there is insufficient data for an AQI."""
    return expr(build_scoring_sql(value_columns)["prominent_pollutant"])


def count_reported_particles(value_columns: Sequence[str] = VALUES) -> Column:
    """Count how many of the two particle values are positive."""
    return expr(build_scoring_sql(value_columns)["particles_reported"])


def count_reported_gases(value_columns: Sequence[str] = VALUES) -> Column:
    """How many of the five gas values are not zero. Unlike particles, negative gases count."""
    return expr(build_scoring_sql(value_columns)["gases_reported"])


def sufficiency(value_columns: Sequence[str] = VALUES) -> Column:
    """Score data sufficiency from 0 to 3: one for either particle size, one per gas up to two."""
    return expr(build_scoring_sql(value_columns)["sufficiency"])


def has_sufficient_data(value_columns: Sequence[str] = VALUES) -> Column:
    """Check whether there is enough data to compute an AQI."""
    return sufficiency(value_columns) == MIN_SUFFICIENCY


def aqi(value_columns: Sequence[str] = VALUES) -> Column:
    """Return the largest sub-index, or 0 for insufficient data. A valid AQI is always positive."""
    return expr(build_scoring_sql(value_columns)["aqi"])


def scores() -> dict[str, Column]:
    """Return both score columns, for `withColumns` on a DataFrame with the seven value columns."""
    return {"prominent_pollutant": prominent_pollutant(), "aqi": aqi()}


def _pick_by_band(
    index: Column, bands: Sequence[Band], choices: Sequence[str]
) -> Column:
    return coalesce(
        *(
            when(
                index.isNotNull() if band.upper is None else index <= band.upper, choice
            )
            for band, choice in zip(bands, choices)
        )
    )


def color(index: Column, bands: Sequence[Band] = BANDS) -> Column:
    """Return the map colour for an AQI value."""
    return _pick_by_band(index, bands, [band.color for band in bands])


def band_name(index: Column) -> Column:
    """Return the band label for an integer AQI, such as '51-100', or 'insufficient' for 0."""
    lower_bounds = [0, *(band.upper for band in BANDS[:-1])]
    names = [
        f"over {lower}" if band.upper is None else f"{lower + 1}-{band.upper}"
        for lower, band in zip(lower_bounds, BANDS)
    ]
    return when(index == 0, "insufficient").otherwise(
        _pick_by_band(index, BANDS, names)
    )
