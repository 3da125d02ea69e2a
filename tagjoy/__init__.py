"""tagjoy: find the happiest hashtags in tables and streams of social posts.

The library is a set of ``Column -> Column`` and ``DataFrame -> DataFrame``
functions built only from Spark's own expressions, so that batch queries and
Structured Streaming jobs share the same logic and Catalyst plans all of it.

Subpackages:

* ``functions``  - column expressions: time parsing, smile scores, tag texts.
* ``operators``  - table transforms: filters, explode, distinct, first score,
  ranking, sliding windows, de-duplication.
* ``sources``    - reading stored tables, landed files and raw JSON lines.
* ``sinks``      - CSV, text-line and report writers.
* ``plans``      - end-to-end queries over a folder of tables.
* ``streaming``  - the same queries as Structured Streaming jobs.
"""

__version__ = "0.1.0"
