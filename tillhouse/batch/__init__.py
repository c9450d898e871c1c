"""Batch jobs that rebuild or merge stored tables.

Each job writes its table under ``output_dir`` (a new scratch directory by default) and returns
the stored table.
"""
