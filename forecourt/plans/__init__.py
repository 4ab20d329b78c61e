"""Batch jobs.

Each job takes a SparkSession and the location of the input tables and returns a DataFrame. Jobs that write
output also take an ``output_dir``. Each job's logic lives in a DataFrame-to-DataFrame transformation in the
same module, so it can be reused with any data source.
"""
