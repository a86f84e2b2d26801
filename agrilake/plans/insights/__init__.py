"""Approximate analytics and machine learning models built on the farm and weather data."""
