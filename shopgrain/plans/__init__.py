"""Whole jobs and table-level entry points.

Functions named ``run_*`` take ``(spark, root)``, where ``root`` is a folder holding one
``<table>.parquet`` per input table, and return the result DataFrame.
"""
