"""Composed jobs and reports.

Functions taking ``(spark, root)`` read the shop's tables from the Parquet folder
``root`` (see :class:`strata.sources.catalog.Catalog`) and return a lazy DataFrame.
Jobs that write tables take explicit paths and return what they wrote.
"""
