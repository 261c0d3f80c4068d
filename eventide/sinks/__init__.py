"""Deliveries: queue messages (``messages``), per-task writers (``writers``), JDBC (``jdbc``)."""
