"""tabseg: cluster the rows of any table without hand-written feature engineering.

The library profiles a table's schema, decides which columns become features,
fits the feature state (means, deviations, level ranks) with DataFrame
aggregations, builds one feature vector per row with built-in column
expressions, and fits k-means or a Gaussian mixture with Spark MLlib.

Sub-packages:

* ``sources``   -- reading and writing tables: Parquet, CSV, uploaded CSV text,
                   fingerprinted stage tables and the append-only run history.
* ``functions`` -- column-expression helpers (missing values, vectors, CSV
                   fields, Gaussian log densities).
* ``operators`` -- column roles, profiles, the feature state, clustering,
                   scoring against given centres or mixtures, stable layouts.
* ``plans``     -- whole jobs (ingest, prepare features, cluster end to end,
                   staged runs) and the reports built on their results.
* ``streaming`` -- Structured Streaming versions of scoring and history append.
"""

__version__ = "0.1.0"
