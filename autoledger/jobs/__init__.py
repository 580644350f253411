"""Runnable jobs: each takes a SparkSession and the folder holding the input tables.

The folder holds one Parquet file or folder per table: ``car_sales_raw`` (landing
rows), ``car_sales_fact``, ``car_dim`` and ``seller_dim`` (the published marts).
"""
