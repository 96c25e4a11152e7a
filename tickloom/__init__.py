"""tickloom: consolidated stock quotes from database change feeds, on Spark.

Price and volume tables are updated in place on every tick; their change
capture carries the tick history.  tickloom decodes those change feeds
(Kafka-shaped topic records with registry-framed Avro values, or captured
row-change envelopes), routes them into typed price and volume ticks, and
folds the ticks per instrument-day ``(market, ticker, trade_date)`` into
quotes: open, low, high, spot, percent change, latest volume and version.

Everything is a ``DataFrame -> DataFrame`` function so that batch jobs and
Structured Streaming jobs share the same expressions.

Sub-packages:

* ``functions``  column expressions (byte decoding, headers, change, JSON)
* ``sources``    readers of topic records, change logs, published quotes,
                 and the quote sinks
* ``operators``  routing, capture transforms, quote folds, history, audits
                 and source-table edits
* ``plans``      named jobs over a folder of tables, one per query
* ``streaming``  live (micro-batch) versions of the quote processors
"""

__version__ = "0.1.0"
