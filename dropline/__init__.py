"""dropline: turn flat files arriving in drop folders into ordered topic messages, on Spark.

The package is organised the way a Spark job is read:

* ``sources``   - how rows enter: the captured drop-folder table, real text folders,
                  remote listings and topics read back.
* ``functions`` - column expressions (line splitting, UTF-16 widths, headers, charsets).
* ``operators`` - DataFrame-to-DataFrame steps (version chains, event dedupe, routing,
                  encoding, topic checks, reports).
* ``plans``     - whole jobs: the four ingest routes, audit, rejects, and reports.
* ``streaming`` - the same jobs as Structured Streaming queries with checkpoints.
"""

__version__ = "0.1.0"
