"""Structured Streaming jobs.

The ``track_*`` functions accept any streaming DataFrame, maintain their tables in a store and return the running query.
:mod:`doublebill.streaming.jobs` runs them on a file source. No job sets a watermark, so late ratings are never dropped.
"""
