"""Composed jobs, each a function of a Spark session and a folder of tables.

``ingest``: parsing, rejection and profile jobs. ``saved_models``: scoring with
the detectors stored beside the log. ``training``: fitting, storing and scoring
with new detectors. ``storage``: model round trips and reports. ``detection``: the shared
steps of a detection run. ``run``: the command-line entry point.
``reference_sql``: DuckDB statements of what the jobs return.
"""
