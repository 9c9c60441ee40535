"""salesflow: sales, catalogue, stock and inbound-record jobs for an order-management database, on Spark.

The package is organised by role:

* ``functions``  - column expressions (period bounds, exact money rounding, text and id checks).
* ``sources``    - readers that turn landed files and API responses into record tables.
* ``operators``  - DataFrame-to-DataFrame operators (joins, aggregates, windows, table changes).
* ``plans``      - whole jobs that read named tables from a folder and run the operators.
* ``streaming``  - Structured Streaming versions of the ingest, stock and summary jobs.
"""

__version__ = "0.1.0"
