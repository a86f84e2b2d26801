"""Data entered by crews on handheld devices: field records and sync envelopes."""
