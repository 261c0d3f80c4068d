"""Forecasts of water levels from each sensor's daily cycle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.sources.tables import read_table

HOUR, DAY = 3_600_000, 86_400_000
#: The cycle common to all sensors counts as much as so many readings of a sensor's own in an hour.
COMMON_WEIGHT = 3


def hourly_levels(readings: DataFrame, weight: float = COMMON_WEIGHT) -> DataFrame:
    """The expected mean level in every hour of the last day and of the day after it: sensor_id, hour_start, vc_forecast.

    ``readings`` has sensor_id, seq, ts and vc.  Rows that repeat a ``seq`` count
    once, and null levels don't count.  Each day is forecast only from readings
    before it, so the forecasts for the last day can be held against its levels.
    An hour's forecast is the sensor's own mean in that hour of the day, drawn
    towards its overall mean plus the cycle of all sensors where it has few
    readings.  Sensors without a reading before a day have no rows for it.
    """
    known = readings.where("vc is not null and ts is not null")
    last = known.agg(F.floor(F.max("ts") / DAY)).first()[0] or 0
    day, hour = F.floor(F.col("ts") / DAY), F.floor(F.pmod("ts", F.lit(DAY)) / HOUR).cast("int")
    before, after = (F.lit(d).cast("long") for d in (last, last + 1))
    days = F.when(day < last, F.array(before, after)).otherwise(F.array(after))
    hours = (known.dropDuplicates(["seq"]).groupBy("sensor_id", hour.alias("hour"), days.alias("days"))
             .agg(F.sum("vc").alias("total"), F.count("*").alias("n"))
             .select("sensor_id", "hour", F.explode("days").alias("day"), "total", "n")
             .groupBy("day", "sensor_id", "hour").agg(F.sum("total").alias("total"), F.sum("n").alias("n")))
    # At most 24 entries for each sensor and day.
    own = hours.groupBy("day", "sensor_id").agg(
        (F.sum("total") / F.sum("n")).alias("mean"), F.map_from_entries(F.collect_list(F.struct("hour", F.struct("total", "n")))).alias("own"))
    every = own.select("day", "sensor_id", "mean", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"), "own").withColumn("own", F.col("own")[F.col("hour")])
    total, n = F.coalesce("own.total", F.lit(0)), F.coalesce("own.n", F.lit(0))
    # 48 rows, whatever the table holds.
    cycle = every.groupBy("day", "hour").agg(F.coalesce(F.sum(total - n * F.col("mean")) / F.nullif(F.sum(n), F.lit(0)), F.lit(0.0)).alias("cycle"))
    forecast = (total + weight * (F.col("mean") + F.col("cycle"))) / (n + weight)
    return every.join(F.broadcast(cycle), ["day", "hour"]).select(
        "sensor_id", (F.col("day") * DAY + F.col("hour") * HOUR).cast("long").alias("hour_start"), forecast.cast("double").alias("vc_forecast"))


def sensor_level_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly levels of every sensor for the last day in ``sensor_readings`` and the day after it."""
    return hourly_levels(read_table(spark, folder, "sensor_readings"))
