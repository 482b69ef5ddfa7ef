"""armature: A/B-test analysis on Spark.

The package turns raw web-tag events and JSON feedback documents into the
tables an experiment team reads: flattened experiment events, one labelled
row per exposed visitor, conversion rates with a chi-squared verdict, and
rating / tag summaries of the feedback.

Layout:

* ``functions`` - column expressions (parameter lookup, UTC days, the
  chi-squared upper tail, JSON field extraction).
* ``sources`` - readers for event shards, staged CSV exports, JSON lines and
  connector tables.
* ``sinks`` - table writes, CSV exports and views.
* ``operators`` - ``DataFrame -> DataFrame`` building blocks.
* ``plans`` - complete jobs over a folder of tables, storing their outputs.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
