"""DataFrame operators.

* ``sequence``   skew-safe ordered processing: order buckets, running scans,
                 neighbour lookups, time halos and bounded pair joins
* ``running``    running aggregates, first-per-value, distinct sets, top-k
* ``windows``    time, session and count windows
* ``lateness``   per-event watermarks and late-row classification
* ``patterns``   event-sequence pattern shapes with arbitrary step conditions
* ``joins``      as-of control join and match-once join
* ``alerts``     the rising-value timer alert
* ``transforms`` row-wise transforms, partitioning, unions, SQL over DataFrames
"""
