"""Map tiles and hotspot scores. Every function takes the output of ``records.get_valid_detections``."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    call_function,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    pmod,
    radians,
    sequence,
    signum,
    sqrt,
    tan,
    try_divide,
    when,
    year,
)

from cinderwind.functions.numbers import clamp, double, finite, floor_to_int

_GRID_CELLS = 180 * 360


def build_tile_pyramid(detected: DataFrame, max_zoom: int = 10) -> DataFrame:
    """Aggregate detections and radiative power per year and Web Mercator tile, at every zoom level up to ``max_zoom``.

    Detections are counted once at the highest zoom level, and those counts are rolled up into coarser tiles.
    """

    def to_tile_index(normalized_coord: Column) -> Column:
        return clamp(
            floor(normalized_coord * 2**max_zoom), 0, 2**max_zoom - 1
        ).cast("int")

    def scale_to_zoom(name: str) -> Column:
        return call_function("shiftright", col(name), max_zoom - col("zoom")).alias(
            name
        )

    # Spark's asinh loses precision for large negative arguments, which occur near the South Pole.
    latitude = double("latitude")
    northing = signum(latitude) * asinh(tan(radians(F.abs(latitude))))
    max_zoom_tiles = detected.groupBy(
        year("acq_date").alias("year"),
        to_tile_index((double("longitude") + 180) / 360).alias("tile_x"),
        to_tile_index((1 - northing / math.pi) / 2).alias("tile_y"),
    ).agg(
        count("*").alias("n"),
        F.sum(finite("frp")).alias("total"),
        F.max(finite("frp")).alias("most"),
    )
    return (
        max_zoom_tiles.withColumn("zoom", explode(sequence(lit(0), lit(max_zoom))))
        .groupBy("year", "zoom", scale_to_zoom("tile_x"), scale_to_zoom("tile_y"))
        .agg(
            F.sum("n").alias("n_detections"),
            F.sum("total").alias("frp_sum"),
            F.max("most").alias("frp_max"),
        )
    )


def compute_hotspot_scores(detected: DataFrame) -> DataFrame:
    """Compute the yearly Getis-Ord G* score of each one-degree cell with detections in or adjacent to it.

    Each cell's count is replicated to its 3 x 3 neighbourhood, wrapping in longitude. A year has at
    most 64,800 cells, so its mean and standard deviation can safely be computed over a window.
    """
    counts = detected.groupBy(
        year("acq_date").alias("year"),
        least(floor_to_int("latitude"), lit(89)).alias("row"),
        floor_to_int("longitude").alias("col"),
    ).count()
    is_center = (col("north") == 0) & (col("east") == 0)
    cells = (
        counts.withColumn("north", explode(lit([-1, 0, 1])))
        .withColumn("east", explode(lit([-1, 0, 1])))
        .withColumn("grid_row", col("row") + col("north"))
        .withColumn("grid_col", pmod(col("col") + col("east") + 180, 360) - 180)
        .filter(col("grid_row").between(-90, 89))
        .groupBy("year", "grid_row", "grid_col")
        .agg(
            F.sum(when(is_center, col("count")).otherwise(0)).alias("n_detections"),
            F.sum("count").alias("n_around"),
        )
    )
    year_window = Window.partitionBy("year")
    mean = col("mean")
    n_absent_cells = _GRID_CELLS - count("*").over(year_window)
    sum_of_squares = (
        F.sum(F.pow(col("n_detections") - mean, 2)).over(year_window)
        + n_absent_cells * mean * mean
    )
    neighbourhood_size = when(col("grid_row").isin(-90, 89), 6).otherwise(9)
    expected_std = sqrt(sum_of_squares / _GRID_CELLS) * sqrt(
        neighbourhood_size * (_GRID_CELLS - neighbourhood_size) / (_GRID_CELLS - 1)
    )
    return (
        cells.withColumn("mean", F.sum("n_detections").over(year_window) / _GRID_CELLS)
        .withColumn(
            "z_score",
            try_divide(col("n_around") - neighbourhood_size * mean, expected_std),
        )
        .drop("mean")
    )
