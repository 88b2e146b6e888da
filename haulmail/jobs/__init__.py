"""Batch entry points.

A job takes the session and a source, which is a folder of Parquet tables or a `Warehouse`, and
returns its result. A job with an `output` parameter also writes there; without a path it writes
to a scratch folder that is removed when the application ends.
"""
