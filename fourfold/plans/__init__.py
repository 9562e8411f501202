"""Whole jobs over named tables in a folder.

Every public job function takes ``(spark, tables_dir)`` and returns a
DataFrame; jobs that stand for a batch program also write its outputs under
``work_dir(spark, ...)``.
"""
