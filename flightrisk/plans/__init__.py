"""Named queries over a folder of tables.

Every query is a function ``(spark, data_dir) -> DataFrame`` that reads the
Parquet tables ``<data_dir>/<table>.parquet`` it needs and returns a lazy
result. ``history`` covers the on-time records, ``scores`` the published
risk scores and lookups, and ``training`` the models.
"""
