"""Tests for the AQI, the prominent pollutant and the colour bands."""

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, explode, lit

from smogmill.functions import scoring
from smogmill.schema import POLLUTANTS, VALUE_COLUMNS
from tests.builders import make_df
from tests.checks import collect_tuples

# PM2.5, PM10, SO2, NO2, NH3, CO, O3 -> prominent pollutant, sufficiency, AQI.
CASES = {
    "ordinary": ((48, 66, 12, 9, 15, 40, 7), ("PM10", 3, 66)),
    "all zero": ((0, 0, 0, 0, 0, 0, 0), ("PM25", 0, 0)),
    "all missing": ((None,) * 7, ("PM25", 0, 0)),
    "particles tie": ((80, 80, 1, 1, 0, 0, 0), ("PM25", 3, 80)),
    "gases tie": ((1, 0, 0, 90, 90, 0, 0), ("NO2", 3, 90)),
    "both particles count once": ((30, 45, 0, 0, 0, 20, 0), ("PM10", 2, 0)),
    "no particles": ((0, 0, 5, 6, 7, 8, 9), ("O3", 2, 0)),
    "coarse particles suffice": ((None, 10, 0, 0, 0, 40, 5), ("CO", 3, 40)),
    "negative gases count": ((10, 0, -1, -2, 0, 0, 0), ("PM25", 3, 10)),
    "negative particles do not": ((-5, 0, 3, 4, 0, 0, 0), ("NO2", 2, 0)),
    "missing beats negative": ((-1, -1, -1, None, -1, -1, -1), ("NO2", 2, 0)),
}


def compute_scores(spark, rows):
    columns = (scoring.prominent_pollutant(), scoring.sufficiency(), scoring.aqi())
    return collect_tuples(make_df(spark, VALUE_COLUMNS, rows), *columns)


def apply_to_indices(spark, column_fn, indices):
    df = spark.range(1).select(explode(lit(list(indices))).alias("index"))
    return dict(collect_tuples(df, "index", column_fn(col("index"))))


def test_scoring_rules(spark):
    actual = compute_scores(spark, [values for values, _ in CASES.values()])
    assert dict(zip(CASES, actual)) == {
        name: expected for name, (_, expected) in CASES.items()
    }


@given(
    st.lists(st.tuples(*[st.sampled_from([0, 0, -2, 1, 90, 2**62])] * 7), min_size=40)
)
def test_aqi_is_zero_or_prominent_pollutant_value(spark, rows):
    for values, (prominent, sufficiency, aqi) in zip(rows, compute_scores(spark, rows)):
        assert prominent == POLLUTANTS[values.index(max(values))].label
        assert sufficiency == (max(values[:2]) > 0) + min(2, sum(map(bool, values[2:])))
        assert aqi == (max(values) if sufficiency == 3 else 0)


def test_colour_bounds_are_inclusive(spark):
    expected = {
        0: "#00B150",
        50: "#00B150",
        50.5: "#96CD5D",
        100: "#96CD5D",
        101: "#FFFF00",
    }
    expected |= {
        150: "#FFFF00",
        151: "#FFBF00",
        200: "#FFBF00",
        201: "#FF0000",
        250: "#FF0000",
    }
    expected |= {251: "#771A83", 400: "#771A83", 401: "#96CD5D", None: None}
    assert apply_to_indices(spark, scoring.color, expected) == expected


def test_colour_accepts_custom_bands(spark):
    bands = (*scoring.BANDS[:-1], scoring.Band(None, "#7E0023"))
    colours = apply_to_indices(spark, lambda aqi: scoring.color(aqi, bands), [400, 401])
    assert colours == {400: "#771A83", 401: "#7E0023"}


def test_band_names(spark):
    expected = {
        0: "insufficient",
        1: "1-50",
        51: "51-100",
        400: "251-400",
        401: "over 400",
    }
    assert apply_to_indices(spark, scoring.band_name, expected) == expected
