"""Structured Streaming jobs that incrementally update warehouse tables.

Every `start_*` function takes a streaming DataFrame from any source and returns the running query. With an
`interval`, the query runs until stopped. Without one, it processes the available data and exits, for scheduled runs.

Field data can arrive weeks late and must not be dropped, so no job uses a watermark. State is stored in tables to
which each micro-batch appends only its changes.
"""
