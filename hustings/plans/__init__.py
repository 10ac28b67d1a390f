"""Batch jobs and reports.

Each module exposes two interfaces: reusable DataFrame transformations, and queries that take
``(spark, data_dir)`` and run against a directory of election tables.
"""
