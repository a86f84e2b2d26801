"""Spark jobs for farm sensor and weather data."""

from agrilake.session import build_session, configure
from agrilake.sources.warehouse import Warehouse

__all__ = ["Warehouse", "build_session", "configure"]
