"""Day-ahead forecasts, back-tested on the latest fifth of the dates.

Weights are fitted on the dates before the test dates, and each prediction uses only readings from
dates before its own.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, date_add, exp, isnull, lit, log, unix_date

from smogmill.functions import clock, scoring
from smogmill.models import backtest, history
from smogmill.models.backtest import Backtest
from smogmill.operators import rollups
from smogmill.operators.joins import join_null_safe
from smogmill.operators.partitions import repartition_by_keys
from smogmill.schema import CITY, DATE, STATION
from smogmill.session import small_tasks
from smogmill.sources.scratch import WITH_DICTIONARIES, Workspace, checkpoint_rows

# The hours in which what yesterday says about today fades to 1/e.
DECAY_HOURS = 8
# A station that has been silent for this long gets no warning.
ACTIVE_DAYS = 7


def station_index(hours: DataFrame) -> Backtest:
    """Forecast each station's hourly index. The baseline is the index 24 hours earlier.

    The forecast is the station's usual level, times its usual shape at that hour, times what is
    left of yesterday's anomalies at the station, in its city and in its state.
    """
    test_from = backtest.first_test_date(hours)
    with Workspace(hours.sparkSession) as work, small_tasks(hours.sparkSession):
        return _backtest_hours(
            _build_hourly_features(work, hours, test_from), test_from
        )


def _build_hourly_features(
    work: Workspace, hours: DataFrame, test_from: date
) -> DataFrame:
    """Each station's hourly index, with what earlier dates say about that hour and that day."""
    hourly = work.table(history.aggregate_hourly_aqi(hours), WITH_DICTIONARIES)
    days = hourly.groupBy(*STATION, DATE).agg(*history.daily_level_aggregates())
    outlook = history.with_forecast_features(
        days, STATION, history.STATION_REGIONS, test_from
    )

    same_hour = ("measurement_hour", *STATION)
    with_past = repartition_by_keys(hourly, *STATION).withColumns(
        {
            "usual_at_hour": history.trailing_mean(log("aqi"), same_hour),
            "baseline_aqi": history.previous_day_value("aqi", same_hour),
        }
    )
    # Stored, because training and testing both read it. That makes it look small enough to
    # broadcast, which the hint rules out.
    stored = work.table(with_past, WITH_DICTIONARIES)
    return join_null_safe(stored, outlook.hint("shuffle_hash"), [*STATION, DATE])


def _backtest_hours(rows: DataFrame, test_from: date) -> Backtest:
    lasting = history.anomaly_features(history.STATION_REGIONS)
    fading = exp(-col("measurement_hour") / DECAY_HOURS)
    features = {
        "shape": col("usual_at_hour") - col("usual"),
        **lasting,
        **{f"fading_{name}": anomaly * fading for name, anomaly in lasting.items()},
    }
    is_test = col(DATE) >= test_from
    departure = backtest.fit_linear(
        rows.where(~is_test), features, log("aqi") - col("usual")
    )

    predictions = rows.where(is_test).select(
        *STATION,
        clock.hour_start(unix_date(DATE) * 24 + col("measurement_hour")).alias(
            "hour_start"
        ),
        col("aqi").alias("actual_aqi"),
        "baseline_aqi",
        exp(col("usual") + departure).alias("predicted_aqi"),
    )
    return backtest.evaluate_index_forecast("station index", predictions)


def city_index(hours: DataFrame) -> Backtest:
    """Forecast each city's daily index. The baseline is the index of the day before."""
    test_from = backtest.first_test_date(hours)
    hourly = checkpoint_rows(rollups.city_hours_of(hours))
    levels = (
        hourly.select("*", clock.measurement_hour("measurement_time"))
        .groupBy(*CITY, clock.measurement_date("measurement_time"))
        .agg(*history.daily_level_aggregates())
    )
    published = (
        rollups.aggregate_city_days(hourly)
        .where(col("aqi") > 0)
        .select(DATE, *CITY, "aqi")
    )
    days = join_null_safe(published, levels, [DATE, *CITY]).withColumns(
        {"level": log("aqi"), "baseline_aqi": history.previous_day_value("aqi", CITY)}
    )
    regions = {"state": ("country", "state")}
    rows = history.with_forecast_features(days, CITY, regions, test_from)

    is_test = col(DATE) >= test_from
    departure = backtest.fit_linear(
        rows.where(~is_test),
        history.anomaly_features(regions),
        col("level") - col("usual"),
    )
    predictions = rows.where(is_test).select(
        DATE,
        *CITY,
        col("aqi").alias("actual_aqi"),
        "baseline_aqi",
        exp(col("usual") + departure).alias("predicted_aqi"),
    )
    return backtest.evaluate_index_forecast("city index", predictions)


def bad_air_day(
    hours: DataFrame, bad_above: int = scoring.RED_BAND_THRESHOLD
) -> Backtest:
    """The probability that a station's index reaches the red bands on a date.

    The baseline gives every station the share of bad days seen in training.
    """
    test_from = backtest.first_test_date(hours)
    rows = _with_probability(_aggregate_station_days(hours), test_from, bad_above)
    is_bad = col("is_bad").cast("int")
    is_test = col(DATE) >= test_from
    base_rate = rows.where(~is_test).agg(avg(is_bad)).first()[0] or 0.0
    losses = (F.pow(is_bad - guess, 2) for guess in (col("probability"), base_rate))
    return backtest.evaluate("bad air day", rows.where(is_test), "Brier score", *losses)


def predict_bad_air_tomorrow(
    hours: DataFrame, bad_above: int = scoring.RED_BAND_THRESHOLD
) -> DataFrame:
    """The model of `bad_air_day`, fitted on all dates and applied to the day after the last one.

    It covers the stations with an index in the last `ACTIVE_DAYS` dates. The last date may have
    only just begun, so each station's outlook is taken from the last day on which it reported.
    """
    days = checkpoint_rows(_aggregate_station_days(hours))
    tomorrow = (days.agg(F.max(DATE)).first()[0] or date.today()) + timedelta(days=1)
    coming = (
        days.where(col(DATE) >= tomorrow - timedelta(days=ACTIVE_DAYS))
        .groupBy(*STATION)
        .agg(date_add(F.max(DATE), 1).alias(DATE))
    )
    extended = days.unionByName(coming, allowMissingColumns=True)
    rows = _with_probability(extended, tomorrow, bad_above)
    return rows.where(isnull("is_bad")).withColumn(DATE, lit(tomorrow)).drop("is_bad")


def _aggregate_station_days(hours: DataFrame) -> DataFrame:
    by_day = history.aggregate_hourly_aqi(hours).groupBy(*STATION, DATE)
    return by_day.agg(*history.daily_level_aggregates(), F.max("aqi").alias("peak"))


def _with_probability(
    days: DataFrame, trained_until: date, bad_above: int
) -> DataFrame:
    is_bad = col("is_bad").cast("int")
    days = days.withColumn("is_bad", col("peak") > bad_above).withColumns(
        {
            "usual_peak": history.trailing_mean(log("peak"), STATION),
            "bad_share": history.trailing_mean(is_bad, STATION),
        }
    )
    rows = history.with_forecast_features(
        days, STATION, history.STATION_REGIONS, trained_until
    )
    features = {
        "headroom": col("usual") - log(lit(bad_above)),
        "peakedness": col("usual_peak") - col("usual"),
        "bad_share": col("bad_share") - 0.5,
        "is_new": isnull("usual_peak"),
        **history.anomaly_features(history.STATION_REGIONS),
    }
    probability = backtest.fit_logistic(
        rows.where(col(DATE) < trained_until), features, is_bad
    )
    return rows.select(*STATION, DATE, "is_bad", probability.alias("probability"))
