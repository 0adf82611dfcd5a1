"""tidings: summarise and analyse chat messages with Spark, as tables or as streams.

The package is organised by role:

* ``tidings.functions`` - column expressions (JSON payloads, Rome-time formatting, the text analyser,
  the extractive summary).
* ``tidings.operators`` - DataFrame -> DataFrame operators (ingest, enrichment, term tables, top-k,
  nested top-k, keyset paging, reply ledgers, message-log audits, index merges).
* ``tidings.sources`` / ``tidings.sinks`` - readers and writers for the message log, the index, the text
  log, the message topic and the reply outbox.
* ``tidings.streaming`` - Structured Streaming jobs (enrich stream, fan-out, de-duplication, reply
  outbox, live dashboard panels).
* ``tidings.plans`` - named jobs that read tables from a folder and return the result DataFrame.
"""

__version__ = "0.1.0"
