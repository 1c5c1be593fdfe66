"""The analyses: pure functions from DataFrames to a DataFrame.

They neither collect nor cache and do not change session settings.  Joins of
the fact table to a dimension are skew-safe (see :mod:`salescope.operators.joins`)
and sums are aggregated on the fact side before any join where the grouping
allows it, so the shuffle carries one row per key instead of one per line.
"""
