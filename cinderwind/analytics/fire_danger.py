"""Daily fire danger indices, computed as moisture-balance recurrences over each station's time series."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    datediff,
    element_at,
    exp,
    greatest,
    lag,
    last,
    lit,
    log,
    month,
    sqrt,
    try_divide,
    when,
)

from cinderwind.functions.numbers import clamp, double
from cinderwind.operators.records import to_metric, deduplicate_station_days
from cinderwind.operators.recurrence import Arrays, apply_recurrence
from cinderwind.operators.series import day_window

# Maximum soil moisture deficit and canopy interception, in mm (Keetch and Byram, 1968).
_FIELD_CAPACITY = 203.2
_INTERCEPTION = 5.08

# The standard start-up values of the fine fuel moisture, duff moisture and drought codes.
INITIAL_MOISTURE_CODES = {"ffmc": 85.0, "dmc": 6.0, "dc": 15.0}

# Day-length factors from January to December, keyed by the lower bound of each latitude band
# (Lawson and Armitage, "Weather guide for the Canadian Forest Fire Danger Rating System", 2008).
_DUFF_DAY_LENGTH = {
    30: (6.5, 7.5, 9.0, 12.8, 13.9, 13.9, 12.4, 10.9, 9.4, 8.0, 7.0, 6.0),
    10: (7.9, 8.4, 8.9, 9.5, 9.9, 10.2, 10.1, 9.7, 9.1, 8.6, 8.1, 7.8),
    -10: (9.0,) * 12,
    -30: (10.1, 9.6, 9.1, 8.5, 8.1, 7.8, 7.9, 8.3, 8.9, 9.4, 9.9, 10.2),
    -90: (11.5, 10.5, 9.2, 7.9, 6.8, 6.2, 6.5, 7.4, 8.7, 10.0, 11.2, 11.8),
}
_DROUGHT_DAY_LENGTH = {
    20: (-1.6, -1.6, -1.6, 0.9, 3.8, 5.8, 6.4, 5.0, 2.4, 0.4, -1.6, -1.6),
    -20: (1.4,) * 12,
    -90: (6.4, 5.0, 2.4, 0.4, -1.6, -1.6, -1.6, -1.6, -1.6, 0.9, 3.8, 5.8),
}
_STANDARD_LATITUDE = 46


def compute_drought_index(reports: DataFrame) -> DataFrame:
    """Compute the Keetch-Byram soil moisture deficit in mm per station and day, starting from saturated soil.

    Rain reduces the deficit, then a temperature-dependent fraction of the remaining moisture evaporates.
    That fraction is larger at stations with more annual rain, which support more vegetation.
    """
    annual_rain = 365 * avg("rain").over(Window.partitionBy("station"))
    evaporation = 0.968 * exp(0.0875 * double("max_temp") + 1.5552) - 8.3
    drying_fraction = clamp(
        0.001 * evaporation / (1 + 10.88 * exp(-0.001736 * col("annual_rain"))),
        0.0,
        1.0,
    )
    daily = (
        deduplicate_station_days(reports, "max_temp", "prcp")
        .withColumn("rain", greatest(double("prcp"), lit(0.0)))
        .withColumn("annual_rain", annual_rain)
        .select(
            "station",
            "obs_day",
            greatest(col("rain") - _INTERCEPTION, lit(0.0)).alias("soaking"),
            coalesce(drying_fraction, lit(0.0)).alias("drying"),
        )
    )
    deficits = apply_recurrence(
        daily,
        "station",
        "obs_day",
        ["soaking", "drying"],
        {"drought_index": 0.0},
        _next_deficit,
    )
    return deficits.select("station", "obs_day", "drought_index")


def compute_fire_weather_indices(
    reports: DataFrame,
    stations: DataFrame,
    max_fill_days: int = 3,
    restart_after_days: int = 30,
) -> DataFrame:
    """Compute the Canadian Fire Weather Index system's components per station and day.

    The system expects noon readings, which daily reports lack. The daily maximum temperature, the
    relative humidity derived from it and the dew point, and the mean wind speed serve as proxies, in
    metric units. Missing readings are forward-filled for up to ``max_fill_days``; missing rain counts as zero.
    The moisture codes are reset after a reporting gap longer than ``restart_after_days``.
    """
    station_window = day_window("station")

    def forward_fill(value: Column) -> Column:
        return last(value, ignorenulls=True).over(
            station_window.rangeBetween(-max_fill_days, 0)
        )

    def vapour_pressure(celsius: Column) -> Column:
        return exp(try_divide(17.625 * celsius, 243.04 + celsius))

    temp = to_metric("max_temp")
    wind = to_metric("wdsp")
    humidity = clamp(
        100 * try_divide(vapour_pressure(to_metric("dewp")), vapour_pressure(temp)),
        0.0,
        100.0,
    )
    gap_days = datediff("obs_day", lag("obs_day").over(station_window)) - 1
    daily = (
        deduplicate_station_days(reports, "max_temp", "dewp", "wdsp", "prcp")
        .join(stations.select("station", "latitude", "unit_system"), "station", "left")
        .select(
            "station",
            "obs_day",
            "latitude",
            forward_fill(when(temp.between(-90, 65), temp)).alias("temp_c"),
            forward_fill(when(temp.between(-90, 65), humidity)).alias("humidity"),
            forward_fill(when(wind.between(0, 400), wind)).alias("wind_kmh"),
            greatest(to_metric("prcp"), lit(0.0)).alias("rain_mm"),
            coalesce(gap_days > restart_after_days, lit(True)).alias("is_restart"),
        )
    )
    return add_fire_weather_indices(daily).drop("latitude")


def add_fire_weather_indices(daily: DataFrame) -> DataFrame:
    """Add the three moisture codes, the indices ``isi``, ``bui`` and ``fwi``, and the daily severity rating ``dsr``.

    Requires ``station``, ``obs_day``, ``latitude``, ``temp_c``, ``humidity``, ``wind_kmh``, ``rain_mm``
    and ``is_restart``. A code with a missing input keeps its previous value, and that day's ``fwi`` is null.
    The equations are from Van Wagner, "Development and structure of the Canadian Forest Fire Weather
    Index System" (1987).
    """
    terms = _weather_terms()
    moisture_codes = apply_recurrence(
        daily.withColumns(terms),
        "station",
        "obs_day",
        [*terms, "rain_mm", "is_restart"],
        INITIAL_MOISTURE_CODES,
        _next_codes,
    )
    ffmc, dmc, dc, bui = map(col, ("ffmc", "dmc", "dc", "bui"))
    moisture = 147.2 * (101 - ffmc) / (59.5 + ffmc)
    fine_fuel_factor = 91.9 * exp(-0.1386 * moisture) * (1 + moisture**5.31 / 4.93e7)
    spread_index = when(
        col("humidity").isNotNull(),
        0.208 * exp(0.05039 * col("wind_kmh")) * fine_fuel_factor,
    )
    dc_weight = coalesce(try_divide(0.8 * dc, dmc + 0.4 * dc), lit(0.0))
    high_dmc_buildup = greatest(
        dmc - (1 - dc_weight) * (0.92 + (0.0114 * dmc) ** 1.7), lit(0.0)
    )
    buildup_index = when(dmc <= 0.4 * dc, dmc * dc_weight).otherwise(high_dmc_buildup)
    fuel_factor = when(bui <= 80, 0.626 * bui**0.809 + 2).otherwise(
        1000 / (25 + 108.64 * exp(-0.023 * bui))
    )
    intermediate_fwi = 0.1 * col("isi") * fuel_factor
    scaled_fwi = exp(2.72 * (0.434 * log(intermediate_fwi)) ** 0.647)
    return (
        moisture_codes.drop(*terms)
        .withColumns({"isi": spread_index, "bui": buildup_index})
        .withColumn(
            "fwi", when(intermediate_fwi > 1, scaled_fwi).otherwise(intermediate_fwi)
        )
        .withColumn("dsr", 0.0272 * col("fwi") ** 1.77)
    )


def _weather_terms() -> dict[str, Column]:
    """Return the moisture code terms that do not depend on the previous day's state."""
    temp, humidity, wind = map(col, ("temp_c", "humidity", "wind_kmh"))
    saturation = exp((humidity - 100) / 10)
    temp_correction = 0.18 * (21.1 - temp) * (1 - exp(-0.115 * humidity))

    def decay_factor(humidity_term: Column) -> Column:
        rate = 0.424 * (1 - humidity_term**1.7) + 0.0694 * sqrt(wind) * (
            1 - humidity_term**8
        )
        return F.pow(10.0, -rate * 0.581 * exp(0.0365 * temp))

    def degrees_above(base_temp: float) -> Column:
        return clamp(temp - base_temp, 0.0, float("inf"))

    return {
        "dries_to": 0.942 * humidity**0.679 + 11 * saturation + temp_correction,
        "wets_to": 0.618 * humidity**0.753 + 10 * saturation + temp_correction,
        "left_drying": decay_factor(humidity / 100),
        "left_wetting": decay_factor(1 - humidity / 100),
        "duff_drying": 1.894e-4
        * degrees_above(-1.1)
        * (100 - humidity)
        * _day_length(_DUFF_DAY_LENGTH),
        "deep_drying": clamp(
            0.18 * degrees_above(-2.8) + _day_length(_DROUGHT_DAY_LENGTH) / 2,
            0.0,
            float("inf"),
        ),
    }


def _day_length(bands: Mapping[int, Sequence[float]]) -> Column:
    latitude = when(col("latitude").between(-90, 90), col("latitude")).otherwise(
        _STANDARD_LATITUDE
    )
    monthly_factors = coalesce(
        *(
            when(latitude >= min_lat, lit(list(factors)))
            for min_lat, factors in bands.items()
        )
    )
    return element_at(monthly_factors, month("obs_day"))


def _next_deficit(state: Arrays, day: Arrays) -> Arrays:
    deficit = np.maximum(state["drought_index"] - day["soaking"], 0)
    return {
        "drought_index": np.minimum(
            deficit + (_FIELD_CAPACITY - deficit) * day["drying"], _FIELD_CAPACITY
        )
    }


def _next_codes(state: Arrays, day: Arrays) -> Arrays:
    previous = {
        name: np.where(day["is_restart"], initial, state[name])
        for name, initial in INITIAL_MOISTURE_CODES.items()
    }
    # Suppress floating-point warnings, since both branches of each ``np.where`` are evaluated.
    with np.errstate(all="ignore"):
        updated = {
            "ffmc": _next_fine_fuel_code(previous["ffmc"], day),
            "dmc": _duff_code_after_rain(previous["dmc"], day["rain_mm"])
            + day["duff_drying"],
            "dc": _drought_code_after_rain(previous["dc"], day["rain_mm"])
            + day["deep_drying"],
        }
    return {
        name: np.where(np.isnan(values), previous[name], values)
        for name, values in updated.items()
    }


def _next_fine_fuel_code(code: np.ndarray, day: Arrays) -> np.ndarray:
    moisture = 147.2 * (101 - code) / (59.5 + code)
    effective_rain = day["rain_mm"] - 0.5
    absorbed = (
        42.5
        * effective_rain
        * np.exp(-100 / (251 - moisture))
        * (1 - np.exp(-6.93 / effective_rain))
    )
    absorbed += 0.0015 * np.maximum(moisture - 150, 0) ** 2 * np.sqrt(effective_rain)
    moisture = np.where(
        effective_rain > 0, np.minimum(moisture + absorbed, 250), moisture
    )
    equilibrium = np.clip(moisture, day["wets_to"], day["dries_to"])
    moisture = equilibrium + (moisture - equilibrium) * np.where(
        moisture > equilibrium, day["left_drying"], day["left_wetting"]
    )
    return np.clip(59.5 * (250 - moisture) / (147.2 + moisture), 0, 101)


def _duff_code_after_rain(code: np.ndarray, rain: np.ndarray) -> np.ndarray:
    effective_rain = 0.92 * rain - 1.27
    high_dmc_slope = np.where(
        code <= 65, 14 - 1.3 * np.log(code), 6.2 * np.log(code) - 17.2
    )
    slope = np.where(code <= 33, 100 / (0.5 + 0.3 * code), high_dmc_slope)
    free_moisture = np.exp(5.6348 - code / 43.43) + 1000 * effective_rain / (
        48.77 + slope * effective_rain
    )
    return np.where(
        rain > 1.5, np.maximum(244.72 - 43.43 * np.log(free_moisture), 0), code
    )


def _drought_code_after_rain(code: np.ndarray, rain: np.ndarray) -> np.ndarray:
    moisture_equivalent = 800 * np.exp(-code / 400) + 3.937 * (0.83 * rain - 1.27)
    return np.where(
        rain > 2.8, np.maximum(400 * np.log(800 / moisture_equivalent), 0), code
    )
