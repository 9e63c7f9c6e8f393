"""Predefined queries over a directory of input tables.

Each query takes `(spark, data_dir)` and returns a DataFrame. It reads the raw tables and builds the
layers it needs in a new directory on shared storage, so queries can run independently. `sql/`
contains plain SQL equivalents where possible.
"""
