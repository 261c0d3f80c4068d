"""Ready-made jobs over the event tables.

Each job takes ``(spark, folder)``, reads the Parquet tables in ``folder`` and
returns a DataFrame; where a job's result can be stated in SQL, the module
keeps that statement next to it as ``<JOB>_SQL``.

* ``text``            word counts, final and running
* ``shop``            page views, visitors, marketing, ad clicks, sliding top items
* ``sensors``         running state, windows, timers, alerts, routing, control switch
* ``lateness``        watermark audit and late-data handling
* ``sensor_patterns`` event-sequence patterns over sensor readings
* ``logins``          repeated login failures
* ``orders``          order timeouts, payment reconciliation, payment KPIs
* ``feed``            queue-message decoding, topic filtering, changelogs, publishing
* ``sensor_sinks``    key-value, search-index and user-writer deliveries
"""
