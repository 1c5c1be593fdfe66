"""salescope: retail star-schema analytics on Apache Spark.

The library turns a sales fact table and its customer and product dimensions
into exploration summaries, headline measures, breakdowns, rankings, time
series, shares, segments and per-customer / per-product reports.  Every
analysis is a DataFrame-to-DataFrame function built from Spark's own
expressions, so Catalyst can prune, push down and plan it for a cluster.

Sub-packages:

* ``functions``  - column expressions with exact integer and calendar semantics
* ``sources``    - table schemas, readers, the catalogue feed parser, CSV I/O
* ``operators``  - the analyses themselves (DataFrame in, DataFrame out)
* ``plans``      - runnable jobs that read a folder of tables and write outputs
* ``streaming``  - incrementally maintained results over arriving order lines
"""

__version__ = "0.1.0"
