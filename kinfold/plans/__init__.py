"""Batch jobs. Each takes a SparkSession and an input directory and returns its result.

Jobs that write tables also accept ``output_dir``, which defaults to a new scratch directory.
"""
