"""contrail: a PySpark library for building and querying a dimensional flight warehouse.

Sub-packages:

* ``sources``    - landed raw lines, CSV folders, lake tables and table sinks.
* ``functions``  - column expressions: tolerant parsers, clocks, hash keys.
* ``operators``  - ``DataFrame -> DataFrame`` warehouse operators (cleaning, keys,
  dimensions, facts, joins, measures, ranking, change capture, quality, audit).
* ``plans``      - jobs that compose operators over a folder of tables and write
  the warehouse layers (staging, star, bronze/silver/gold, reports).
* ``streaming``  - Structured Streaming forms of file ingestion and change apply.
"""

__version__ = "0.1.0"
