"""Reports over the incident tables.

Each module holds DataFrame-level functions (taking and returning
DataFrames, never acting) plus ``run_*`` functions of ``(spark, tables_dir)``
that read the input tables and return the report, still lazy.
"""
