"""parbook: loan-book risk reporting and exchange-rate snapshots on Apache Spark.

The library is a set of plain functions from DataFrames to DataFrames:

* ``parbook.functions`` - column expressions (date parsing, money rounding, link ids).
* ``parbook.sources``   - readers and writers for landed CSV, sheet, workbook and JSON files.
* ``parbook.operators`` - ledger sequencing, instalment pairing, risk metrics, key checks, rates.
* ``parbook.plans``     - composed jobs: the loan report, portfolio views, ingest and export.
* ``parbook.streaming`` - the incremental exchange-rate refresh.
"""

__version__ = "0.1.0"
