"""tablesync: migrate warehouse tables through a Parquet stage, keep them in sync and check the result.

The package is organised by role:

* ``sources``   - reading and writing tables, the Parquet stage, catalog listings and target tables.
* ``operators`` - pure ``DataFrame -> DataFrame`` transforms: catalog analysis, state, merge, history,
                  reconciliation, data-quality checks and access checks.
* ``functions`` - column-level helpers: type mapping, time parsing, variants, SQL text and run logs.
* ``plans``     - runnable jobs that read named tables from a folder and return a DataFrame.
* ``streaming`` - the Structured Streaming variant of the incremental sync.
"""

__version__ = "0.1.0"
