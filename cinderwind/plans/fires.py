"""Analytics jobs for the fire archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinderwind.analytics import (
    fire_activity,
    fire_events,
    fire_maps,
    fire_neighbours,
    fire_perimeters,
)
from cinderwind.operators.records import get_valid_detections
from cinderwind.sources.datasets import load


def fire_daily_cell_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize fire activity per day and one-degree grid cell."""
    return fire_activity.summarize_daily_cells(_load_detections(spark, data_dir))


def fire_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up fire totals by year, month and satellite, with subtotals and year-over-year change."""
    return fire_activity.build_calendar_rollup(_load_detections(spark, data_dir))


def fire_top_daily_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most intense fire locations per day."""
    return fire_activity.rank_daily_intensity(_load_detections(spark, data_dir))


def fire_persistent_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heat sources that persist across months, to distinguish flares and furnaces from vegetation fires."""
    return fire_activity.find_persistent_sources(_load_detections(spark, data_dir))


def fire_diurnal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize fire detections and intensity by satellite and local solar hour."""
    return fire_activity.compute_diurnal_profile(_load_detections(spark, data_dir))


def fire_season_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the start, peak and end of the fire season per cell and year."""
    return fire_activity.compute_season_timing(_load_detections(spark, data_dir))


def fire_activity_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a cell's detection count spikes relative to the preceding month."""
    return fire_activity.detect_activity_surges(_load_detections(spark, data_dir))


def fire_radiative_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute radiative energy and burned biomass per month and one-degree cell, for use in emission estimates."""
    return fire_activity.compute_radiative_energy(_load_detections(spark, data_dir))


def fire_distinct_pixels_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate burned extent as an approximate distinct pixel count per month, per year and overall."""
    return fire_activity.estimate_burned_extent(_load_detections(spark, data_dir))


def fire_power_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of radiative power per satellite, split by day and night."""
    return fire_activity.estimate_power_quantiles(_load_detections(spark, data_dir))


def fire_busiest_cells_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter cells that account for at least 0.2% of all detections."""
    return fire_activity.find_heavy_hitter_cells(_load_detections(spark, data_dir))


def fire_map_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate yearly fire totals into web map tiles at zoom levels 0 to 10, for heat maps."""
    return fire_maps.build_tile_pyramid(_load_detections(spark, data_dir))


def fire_hotspot_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly hotspot scores that measure elevated fire activity in each cell's neighbourhood."""
    return fire_maps.compute_hotspot_scores(_load_detections(spark, data_dir))


def fire_cross_satellite_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each detection to detections from other satellites within one kilometre and one hour."""
    return fire_neighbours.cross_satellite_matches(_load_detections(spark, data_dir))


def fire_density_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each day's detections by density to separate fire fronts from scattered detections."""
    return fire_neighbours.density_clusters(_load_detections(spark, data_dir))


def fire_event_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group detections adjacent in space and time into fire events with duration, extent and power."""
    return fire_events.build_fire_events(_load_detections(spark, data_dir))


def fire_spread_tracing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each burning pixel back to its ignition point, day by day."""
    return fire_events.trace_spread(_load_detections(spark, data_dir))


def fire_event_perimeters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fire's daily perimeter, burned area, active front and rate of spread."""
    return fire_perimeters.compute_daily_perimeters(_load_detections(spark, data_dir))


def _load_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_valid_detections(load(spark, data_dir, "fire_detections"))
