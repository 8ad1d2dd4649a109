"""tickbars: market trade analytics on Spark.

Raw feed messages and framed log records become typed trades; trades become
per-symbol tumbling-window price bars; bars raise spike alerts and feed daily
reports.  Every job is a plain DataFrame transformation, so the same code
serves batch backfills and Structured Streaming micro-batches.
"""

__version__ = "0.1.0"
