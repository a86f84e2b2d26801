"""Transform raw weather station reports into daily and monthly tables and their snapshots."""
