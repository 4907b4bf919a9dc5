"""loomwork: batch analytics and data-preparation jobs as composable Spark DataFrame operators.

Subpackages:

* ``functions`` - column expressions (amount and date parsing, display masks).
* ``operators`` - ``DataFrame -> DataFrame`` building blocks (balances, windows,
  schema unions, JSON handling, skew tools, rating reports, validation).
* ``sources`` - readers and writers (delimited files, JDBC, incremental loads, merges).
* ``plans`` - ready-made reports bound to named input tables.
* ``streaming`` - Structured Streaming versions of the ledger, request and hospital jobs.
"""

__version__ = "0.1.0"
