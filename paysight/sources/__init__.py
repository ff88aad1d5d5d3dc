"""Declared schemas, typed readers, writers and storage layouts."""
