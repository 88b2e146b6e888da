"""Structured Streaming jobs that process notification log files as they arrive.

Each job stores its tables and checkpoint in one `output` directory and resumes from there on
restart. Emails can arrive days late and must still be counted, so no watermarks are used. State
rows are narrow and belong in the RocksDB state store, which `haulmail.session` configures.
"""
