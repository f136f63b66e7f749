"""Batch jobs.

A job is a function ``(spark, input_dir) -> DataFrame``. Jobs that write output also accept an
``output_dir``, which defaults to a temporary directory kept for the lifetime of the application.
Each ``*_sql`` module provides DuckDB SQL reference queries for testing the matching job module.
"""
