"""Runnable jobs: read a folder of tables, run an analysis, write where asked.

Every job takes ``(spark, source_dir)`` and returns a DataFrame.  Jobs that
publish results (tables, CSV files, audit rows, streaming state) write them
under :func:`salescope.plans.outputs.output_root`.
"""
