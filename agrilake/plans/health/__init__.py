"""Health checks for the tables that the other jobs depend on."""
