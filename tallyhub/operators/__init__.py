"""Reusable DataFrame operators behind the reports and pipelines."""
