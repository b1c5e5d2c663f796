"""Waves of activity: a source's events with no long pause between them.

Events are first summed by source and slot of the clock, no longer than the
pause that ends a wave. Events of one slot are always of one wave, so waves can
be told from each slot's first and last event. The sums only add up: they may
come in any order and from any number of batches, and a source has at most one
slot per half hour, however many events it sends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarpit.functions import eventtypes as ev

SLOT_MINUTES = 30
_MINUTE = 60_000_000  # microseconds


def activity_slots(events: DataFrame) -> DataFrame:
    """Events and successful logins by source, slot, session and sensor, with the first and last time."""
    slot = F.floor(F.unix_micros("ts") / F.lit(SLOT_MINUTES * _MINUTE)).cast("long")
    return events.groupBy("src_ip", slot.alias("slot"), "session", "sensor").agg(
        F.min("ts").alias("started"), F.max("ts").alias("ended"),
        F.count(F.lit(1)).alias("events"), F.count_if(F.col("eventid") == ev.LOGIN_OK).alias("logins_ok"),
    )


def waves(slots: DataFrame, gap_minutes: int = SLOT_MINUTES) -> DataFrame:
    """One row per wave; a pause of more than ``gap_minutes`` begins a new one."""
    if gap_minutes < SLOT_MINUTES:
        raise ValueError(f"gap_minutes must be at least {SLOT_MINUTES}, the length of a slot")
    spans = slots.groupBy("src_ip", "slot").agg(F.min("started").alias("first"), F.max("ended").alias("last"))
    order = Window.partitionBy("src_ip").orderBy("slot")  # at most one row per source and slot
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(order))
    begun = spans.withColumn("begins", F.when(F.coalesce(pause > gap_minutes * _MINUTE, F.lit(True)), F.col("first")))
    starts = begun.select("src_ip", "slot", F.max("begins").over(order).alias("wave"))
    return slots.join(starts, ["src_ip", "slot"]).groupBy("src_ip", F.col("wave").alias("started")).agg(
        F.max("ended").alias("ended"), F.sum("events").alias("events"), F.countDistinct("session").alias("sessions"),
        F.countDistinct("sensor").alias("sensors"), F.sum("logins_ok").alias("logins_ok"),
    )
