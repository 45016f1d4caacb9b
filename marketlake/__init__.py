"""marketlake: a Spark-native market-snapshot lakehouse.

Raw fetch files (JSON arrays of asset quotes) are decoded into a typed,
date-partitioned silver price history; gold tables (market leaders,
liquidity ranking, price trends) are derived from it for one day or a
whole date range; dashboard views, data-quality steps, audits and
streaming loaders build on the same DataFrame operators.

Subpackages:

* ``functions`` - column expressions (number parsing, JSON payload access,
  time arithmetic, formatting).
* ``sources``   - readers and writers (landing zone, silver, gold, catalog).
* ``operators`` - DataFrame -> DataFrame transformations.
* ``plans``     - runnable jobs that read table folders and write tables.
* ``streaming`` - Structured Streaming loaders.
"""

__version__ = "0.1.0"
