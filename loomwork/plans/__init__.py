"""Ready-made reports bound to named input tables.

Every report is a function ``(spark, base)`` that reads its tables from the folder
``base`` (one ``<name>.parquet`` per table) and returns a lazy DataFrame. Where a
report's result can be stated in plain SQL, the module keeps that SQL beside it as a
constant (suffix ``_SQL``) over views named like the tables; the tests compare the
two on real tables.
"""
