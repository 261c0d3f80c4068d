"""eventide: event-stream analytics on Spark.

Composable DataFrame operators for running aggregates, time/session/count
windows, late-data handling, stateful alerts, stream reconciliation and
event-sequence matching, plus ready-made jobs over sensor, shop, login,
order and payment logs.  Every operator is a plain function from
DataFrame(s) to DataFrame; jobs in ``eventide.plans`` take
``(spark, folder)`` and read the Parquet tables found there.
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
