"""skyforge: Spark-native validation, cross-matching and enrichment of sky catalogues.

The package is organised by what a piece of code is:

* ``functions``  - column expressions (sky geometry, quality rules, redshift merge, release labels)
* ``operators``  - DataFrame-in, DataFrame-out building blocks (schema, quality, grouping,
                   sky joins, enrichment, watermarks, change detection, reports)
* ``sources``    - CSV and release-file readers, and the snapshot table store
* ``streaming``  - Structured Streaming jobs (release-file landing, running quality counts)
* ``plans``      - the bronze, silver and gold stages, the scheduled refresh, and the
                   named queries that run them over a folder of catalogue tables
"""

__version__ = "0.1.0"
