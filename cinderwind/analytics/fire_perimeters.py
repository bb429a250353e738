"""Daily perimeter and growth metrics for fire events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    concat,
    concat_ws,
    cos,
    count,
    count_if,
    datediff,
    explode,
    greatest,
    hypot,
    lag,
    lit,
    radians,
    when,
)

from cinderwind.analytics.fire_events import label_burn_components
from cinderwind.functions.geo import KM_PER_DEGREE
from cinderwind.operators.records import PIXEL, PIXELS_PER_DEGREE
from cinderwind.operators.series import day_window
from cinderwind.workspace import materialize

_PIXEL_KM = KM_PER_DEGREE / PIXELS_PER_DEGREE

# Outward normals of the outline's sides, anticlockwise from east, as (east, north) vectors. Each
# adjacent pair has determinant 1, so the sides intersect at integer pixel corners.
_HALF_CIRCLE_DIRECTIONS = (
    (1, 0),
    (2, 1),
    (1, 1),
    (1, 2),
    (0, 1),
    (-1, 2),
    (-1, 1),
    (-2, 1),
)
_DIRECTIONS = (
    *_HALF_CIRCLE_DIRECTIONS,
    *((-east, -north) for east, north in _HALF_CIRCLE_DIRECTIONS),
)
_EXTENT_COLUMNS = tuple(f"reach_{index}" for index in range(len(_DIRECTIONS)))


def compute_daily_perimeters(detected: DataFrame) -> DataFrame:
    """Return one row per fire event and detection date, given ``records.get_valid_detections`` output.

    Columns:
        n_active_pixels, n_new_pixels: The number of pixels burning that day, and burning for the first time.
        burned_area_km2: The cumulative area of all burned pixels.
        perimeter_km: The length of that area's boundary along pixel sides, including unburned islands.
        active_front_km: The part of the perimeter that belongs to pixels burning that day.
        spread_km_per_day: How fast the outline's fastest side advanced since the previous row.
        outline: A convex WKT polygon of up to 16 sides that encloses the burned area.

    All of these derive from daily aggregates and their running sums or maxima, so a fire's pixels are
    never collected into one partition, however large it is.
    """
    burns = materialize(
        label_burn_components(detected).select(
            *PIXEL, "acq_date", "component", "first_record_id"
        ),
        "events",
    )
    event_ids = burns.groupBy("component").agg(
        F.min("first_record_id").alias("event_id")
    )
    daily_stats = _compute_daily_growth(burns).join(
        _compute_daily_edges(burns), ["component", "acq_date"]
    )

    event_window = day_window("component", day="acq_date")
    cumulative_stats = daily_stats.withColumns(
        {
            "burned_area_km2": F.sum("new_area_km2").over(event_window),
            "perimeter_km": F.sum("edge_change_km").over(event_window),
            **{extent: F.max(extent).over(event_window) for extent in _EXTENT_COLUMNS},
        }
    )
    advances_km = [
        (F.col(extent) - lag(extent).over(event_window))
        / hypot(east / F.col("pixel_width_km"), lit(north / _PIXEL_KM))
        for extent, (east, north) in zip(_EXTENT_COLUMNS, _DIRECTIONS)
    ]
    days_elapsed = datediff("acq_date", lag("acq_date").over(event_window))
    perimeters = cumulative_stats.withColumns(
        {
            "spread_km_per_day": greatest(*advances_km) / days_elapsed,
            "outline": _bounding_polygon(),
        }
    )
    return perimeters.join(event_ids, "component").select(
        "event_id",
        "acq_date",
        "n_active_pixels",
        "n_new_pixels",
        "burned_area_km2",
        "perimeter_km",
        "active_front_km",
        "spread_km_per_day",
        "outline",
    )


def _pixel_width_km(row: Column) -> Column:
    """Return the pixel width at a latitude given in pixel rows. The row at exactly 90 degrees lies past the pole."""
    return _PIXEL_KM * F.abs(cos(radians(row / PIXELS_PER_DEGREE)))


def _compute_daily_growth(burns: DataFrame) -> DataFrame:
    """Compute pixel counts, newly burned area and the extent in each direction, per fire and date."""
    row, col = map(F.col, PIXEL)
    is_new = F.col("acq_date") == F.min("acq_date").over(
        Window.partitionBy("component", *PIXEL)
    )
    extents = [
        F.max(east * col + north * row + (max(east, 0) + max(north, 0))).alias(extent)
        for extent, (east, north) in zip(_EXTENT_COLUMNS, _DIRECTIONS)
    ]
    return (
        burns.withColumns({"is_new": is_new, "width_km": _pixel_width_km(row + 0.5)})
        .groupBy("component", "acq_date")
        .agg(
            count("*").alias("n_active_pixels"),
            count_if("is_new").alias("n_new_pixels"),
            F.sum(
                when(F.col("is_new"), F.col("width_km") * _PIXEL_KM).otherwise(0)
            ).alias("new_area_km2"),
            avg("width_km").alias("pixel_width_km"),
            *extents,
        )
    )


def _compute_daily_edges(burns: DataFrame) -> DataFrame:
    """Compute the change in perimeter and the length of the active front, per fire and date.

    A pixel side is added to the perimeter when one of its two pixels first burns, and removed when the other does.
    """
    row = F.col("pixel_row")
    col = F.col("pixel_col")
    date = F.col("acq_date")
    is_horizontal = F.col("is_level")
    is_far_side = F.col("is_far_side")
    sides = (
        burns.withColumn("is_level", explode(lit([True, False])))
        .withColumn("is_far_side", explode(lit([True, False])))
        .withColumns(
            {
                "side_row": row + (is_horizontal & is_far_side).cast("int"),
                "side_col": col + (~is_horizontal & is_far_side).cast("int"),
            }
        )
    )
    side_window = Window.partitionBy("component", "side_row", "side_col", "is_level")
    lower_first_burn, upper_first_burn = (
        F.min(when(condition, date)).over(side_window)
        for condition in (is_far_side, ~is_far_side)
    )
    own_first_burn = when(is_far_side, lower_first_burn).otherwise(upper_first_burn)
    adjacent_first_burn = when(is_far_side, upper_first_burn).otherwise(
        lower_first_burn
    )

    length_km = when(is_horizontal, _pixel_width_km(F.col("side_row"))).otherwise(
        _PIXEL_KM
    )
    is_boundary = F.col("facing_first").isNull() | (F.col("facing_first") > date)
    perimeter_change = (
        when(~F.col("is_new"), 0)
        .when(is_boundary, length_km)
        .when(F.col("facing_first") < date, -length_km)
    )
    return (
        sides.withColumns(
            {"is_new": date == own_first_burn, "facing_first": adjacent_first_burn}
        )
        .groupBy("component", "acq_date")
        .agg(
            F.sum(perimeter_change.otherwise(0)).alias("edge_change_km"),
            F.sum(when(is_boundary, length_km).otherwise(0)).alias("active_front_km"),
        )
    )


def _bounding_polygon() -> Column:
    """Build the WKT polygon whose vertices are the intersections of adjacent sides."""
    sides = list(zip(map(F.col, _EXTENT_COLUMNS), _DIRECTIONS))
    vertices = [
        concat_ws(
            " ",
            (extent * next_north - next_extent * north) / PIXELS_PER_DEGREE,
            (next_extent * east - extent * next_east) / PIXELS_PER_DEGREE,
        )
        for (extent, (east, north)), (next_extent, (next_east, next_north)) in zip(
            sides, sides[1:] + sides[:1]
        )
    ]
    ring = concat_ws(", ", array_distinct(array(*vertices)), vertices[0])
    return concat(lit("POLYGON (("), ring, lit("))"))
