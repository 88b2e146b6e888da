"""I/O for source tables, flat files, persisted results and the shared working directory."""
