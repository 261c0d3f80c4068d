"""Structured Streaming jobs (``jobs``) and their idempotent result tables (``sinks``)."""
