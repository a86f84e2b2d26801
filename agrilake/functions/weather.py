"""Weather unit conversions and category labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

KELVIN_AT_ZERO_CELSIUS = 273.15
MAX_HUMIDITY_PERCENT = 100.0


def to_fahrenheit(celsius: Column) -> Column:
    return celsius * 9 / 5 + 32


def to_celsius(fahrenheit: Column) -> Column:
    return (fahrenheit - 32) * 5 / 9


def repair_temperature(value: Column) -> Column:
    """Normalise a station reading of unknown unit to Celsius, treating values above 100 as Kelvin."""
    return F.when(value > 100, value - KELVIN_AT_ZERO_CELSIUS).otherwise(value)


def repair_rainfall(value: Column) -> Column:
    """Normalise a station reading of unknown unit to millimetres, treating values below 1 as metres."""
    return F.when(value < 1, value * 1000).otherwise(value)


def daily_mean_temperature(
    maximum: Column, minimum: Column, measured_mean: Column | None = None
) -> Column:
    """Return the measured daily mean temperature, falling back to the midpoint of the maximum and minimum."""
    midpoint = (maximum + minimum) / 2
    return midpoint if measured_mean is None else F.coalesce(measured_mean, midpoint)


def rain_category(millimetres: Column) -> Column:
    """Classify daily rainfall by intensity."""
    return (
        F.when(millimetres.isNull(), "unknown")
        .when(millimetres == 0, "dry")
        .when(millimetres < 2, "light")
        .when(millimetres < 10, "moderate")
        .otherwise("heavy")
    )


def sky_description(fahrenheit: Column) -> Column:
    """Map a mean temperature to the dashboard's weather label."""
    return (
        F.when(fahrenheit > 75, "Sunny")
        .when(fahrenheit > 60, "Partly Cloudy")
        .when(fahrenheit > 45, "Cloudy")
        .otherwise("Cool")
    )
