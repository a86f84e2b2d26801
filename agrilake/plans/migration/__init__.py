"""Migrate relational sensor and reading tables to nested, sharded documents and audit the results."""
