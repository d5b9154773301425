"""Analytic jobs, one module per workload. Each job function takes ``(spark, data_dir)`` and returns a
DataFrame; the operator functions beneath them take DataFrames."""
