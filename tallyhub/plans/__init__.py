"""The reports and pipelines: functions from tables to a DataFrame.

Each analysis is a function over DataFrames; beside it a ``*_job`` wrapper
takes ``(spark, root)``, reads the raw tables under ``root`` and returns the
analysis with its default parameters.
"""
