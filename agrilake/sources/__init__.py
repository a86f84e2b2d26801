"""Data I/O: input schemas, files, stored tables and snapshots."""
