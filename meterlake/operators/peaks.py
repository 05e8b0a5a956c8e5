"""Find the fixed-length sliding window with the most events, without sorting each key's events.

Events are counted per time slot. These counts bound the event count of any window starting in a
slot, which prunes nearly all slots. Individual events are then examined only in the candidate slots
and in the slots where their windows end.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    max_by,
    pmod,
    struct,
    when,
)

from meterlake.functions.numbers import floor_div
from meterlake.scratch import materialize


def find_peak_windows(
    events: DataFrame, key: str, time_col: str, slot: int, slots_per_span: int
) -> DataFrame:
    """Return the peak_start and peak_count of each key's busiest window, and the key's event_count.

    Times are integers; events with a null key or time are ignored. A window starts at an event,
    has length `slots_per_span * slot`, and excludes its end. Ties go to the earliest window.
    """
    slot_cols = floor_div(time_col, slot).alias("slot"), pmod(
        time_col, lit(slot)
    ).alias("offset")
    events = events.select(key, *slot_cols).dropna()
    boundary_slots = materialize(_candidate_window_bounds(events, key, slots_per_span))

    # As the window slides, events leave from its start (head) slot and enter from its end slot.
    deltas = (
        events.join(boundary_slots, [key, "slot"])
        .groupBy(key, "start_slot", "whole_slots", "event_count", "offset")
        .agg(
            count_if("is_head").alias("leaving"),
            count_if(~col("is_head")).alias("entering"),
        )
    )
    preceding_window = (
        Window.partitionBy(key, "start_slot")
        .orderBy("offset")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    net_change = coalesce(
        F.sum(col("entering") - col("leaving")).over(preceding_window), lit(0)
    )
    candidates = (
        deltas.withColumn("peak_start", col("start_slot") * slot + col("offset"))
        .withColumn("peak_count", col("whole_slots") + net_change)
        .filter(col("leaving") > 0)
    )
    return candidates.groupBy(key).agg(
        max_by("peak_start", struct("peak_count", -col("peak_start"))).alias(
            "peak_start"
        ),
        F.max("peak_count").alias("peak_count"),
        F.max("event_count").alias("event_count"),
    )


def _candidate_window_bounds(
    events: DataFrame, key: str, slots_per_span: int
) -> DataFrame:
    """Return a start-slot and an end-slot row for each slot where the peak window could start."""
    key_window = Window.partitionBy(key)
    slot_window = key_window.orderBy("slot")
    bounds = (
        events.groupBy(key, "slot")
        .count()
        .select(
            key,
            col("slot").alias("start_slot"),
            F.sum("count")
            .over(slot_window.rangeBetween(0, slots_per_span - 1))
            .alias("whole_slots"),
            F.sum("count")
            .over(slot_window.rangeBetween(0, slots_per_span))
            .alias("at_most"),
            F.sum("count").over(key_window).alias("event_count"),
        )
    )
    # Lower bound: a window starting at a slot's first event has at least whole_slots events.
    bounds = bounds.withColumn("assured", F.max("whole_slots").over(key_window))
    candidates = bounds.filter(col("at_most") >= col("assured"))
    endpoints = candidates.withColumn("is_head", explode(array(lit(True), lit(False))))
    slot = col("start_slot") + when(col("is_head"), 0).otherwise(slots_per_span)
    return endpoints.select(
        key, slot.alias("slot"), "is_head", "start_slot", "whole_slots", "event_count"
    )
