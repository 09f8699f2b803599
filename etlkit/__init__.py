"""etlkit: everyday ETL jobs expressed as Spark DataFrame plans.

The package turns raw operational inputs (field-change logs, provider
responses, repayment schedules, player CSVs and employee workbooks) into
clean, typed and normalized tables. Every job is a lazy DataFrame plan that
Catalyst optimizes; Python runs on executors only where a file format or a
network call needs it (workbook parsing and HTTP requests).

Layout:

* ``etlkit.functions`` - Column expressions (casts, recodes, formatting, JSON).
* ``etlkit.operators`` - DataFrame operators (ordered windows, change-log pivot,
  profiling, normalization).
* ``etlkit.sources`` - readers and writers (CSV, workbooks, JDBC, HTTP).
* ``etlkit.plans`` - end-to-end jobs, one function per report or load.
* ``etlkit.streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
