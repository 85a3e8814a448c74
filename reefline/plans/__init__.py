"""Jobs over a folder of domain tables.

Each function takes ``(spark, location, ...)`` where ``location`` is the folder
holding the ``<table>.parquet`` files, composes operators and returns the result
DataFrame. Functions named ``write_*`` also write the next tables.
"""
