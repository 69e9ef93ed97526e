"""Jobs of the language catalogue, its two child tables and the reports.

Each module holds DataFrame-level functions (DataFrames in, DataFrame out) and, for every job, a
`*_job(spark, data_dir)` function that reads the raw tables under data_dir and returns its result.
"""
