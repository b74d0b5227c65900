"""tidewater: Spark-native ingestion and rollups for an energy-series lake and a games-catalog lake.

The package is a set of DataFrame -> DataFrame and Column -> Column functions:

* ``functions``  - column expressions (period keys, labels, timestamp checks, codecs)
* ``sources``    - readers for documents, CSV text, record streams and catalog tables
* ``sinks``      - keyed message publishing, raw/error zones, processed Parquet
* ``operators``  - shaping, envelopes, rollups and the analytics built on them
* ``streaming``  - Structured Streaming plans for ingest, dedup and live rollups
* ``plans``      - whole jobs over a folder of tables, one function per job
"""

__version__ = "0.1.0"
