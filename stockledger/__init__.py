"""stockledger: inventory, purchasing and sales jobs for a bar chain, on Spark.

The package is organised as:

- ``sources``   explicit table schemas, typed reads and writes;
- ``functions`` reusable column expressions (exact money arithmetic, null-strict sums, labels);
- ``operators`` pure DataFrame -> DataFrame building blocks (reports, ledgers, checks, restocking);
- ``plans``     end-to-end jobs that read a folder of tables, run operators and write results;
- ``streaming`` Structured Streaming versions of the ledgers and reports.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
