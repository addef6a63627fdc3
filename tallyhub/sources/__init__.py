"""Typed readers for the raw tables and the table sinks jobs write to."""

from tallyhub.sources.tables import Tables

__all__ = ["Tables"]
