"""Readers: event tables (``tables``), files (``files``) and queue messages (``feed``)."""
