"""Stateful per-key alerts, in batch form over an ordered log.

``rising_alerts`` replays a keyed timer job: a rise (or a key's first row)
arms a deadline ``delay`` after the row's time unless one is armed; an equal
or lower value disarms it; a deadline at or before a row's time fires before
that row is handled, and deadlines still armed at the end fire.

Rows split into *streaks*: a non-rising row followed by the rising rows after
it (the key's first row starts streak 0).  A non-rising row disarms, so each
streak starts unarmed and its deadlines form a chain -- the first rising row
arms, and the first rising row at or after a deadline fires it and re-arms.
The chain is folded over the streak's sorted times with ``F.aggregate`` in
the JVM; the last deadline fires if the next streak starts at or after it, or
if none follows.  A strictly rising streak is bounded by the number of
distinct values, which keeps each fold small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators import sequence as sq


def rising_alerts(df: DataFrame, keys: Sequence[str], order: Sequence[str], order_num: Column, value: str,
                  time_us: Column, delay_us: int, id_col: str, *, width: int | None = None) -> DataFrame:
    """Alerts of the rising-value timer job: keys, ``alert_us`` (deadline, epoch
    micros) and ``armed_by`` (``id_col`` of the row that armed it)."""
    keys = list(keys)
    b = sq.bucketed(df.withColumn("_t", time_us), order_num, width=width)
    nb = sq.neighbors(b, keys, order, [value], prev=1)
    rising = F.col("prev_1").isNull() | (F.col(value) > F.col("prev_1").getField(value))
    flagged = nb.withColumn("_rise", rising)
    streaks = sq.scan(flagged, keys, ["_pos"], {"_streak": ("sum", (~F.col("_rise")).cast("long"))})
    per = streaks.groupBy(*keys, "_streak").agg(
        F.min(sq.BUCKET).alias(sq.BUCKET), F.min("_t").alias("_start"),
        F.array_sort(F.collect_list(F.when(F.col("_rise"), F.struct("_pos", "_t", F.col(id_col).alias("_id")))))
        .alias("_rows"))
    per = sq.neighbors(per, keys, ["_streak"], ["_start"], nxt=1).withColumn("_next_start", F.col("next_1._start"))
    zero = F.struct(F.lit(None).cast("long").alias("d"), F.lit(None).cast(df.schema[id_col].dataType).alias("by"),
                    F.array().cast(f"array<struct<d:bigint,by:{df.schema[id_col].dataType.simpleString()}>>")
                    .alias("fired"))

    def step(acc: Column, row: Column) -> Column:
        fire = acc["d"].isNotNull() & (row["_t"] >= acc["d"])
        fired = F.when(fire, F.array_append(acc["fired"], F.struct(acc["d"].alias("d"), acc["by"].alias("by")))) \
            .otherwise(acc["fired"])
        arm = acc["d"].isNull() | fire
        return F.struct(F.when(arm, row["_t"] + F.lit(delay_us)).otherwise(acc["d"]).alias("d"),
                        F.when(arm, row["_id"]).otherwise(acc["by"]).alias("by"), fired.alias("fired"))

    def finish(acc: Column) -> Column:
        last = acc["d"].isNotNull() & (F.col("_next_start").isNull() | (F.col("_next_start") >= acc["d"]))
        return F.when(last, F.array_append(acc["fired"], F.struct(acc["d"].alias("d"), acc["by"].alias("by")))) \
            .otherwise(acc["fired"])

    folded = per.select(*keys, F.explode(F.aggregate(F.col("_rows"), zero, step, finish)).alias("_a"))
    return folded.select(*keys, F.col("_a.d").alias("alert_us"), F.col("_a.by").alias("armed_by"))
