"""parlastat: monthly analytics for a messaging chatbot, built on Spark DataFrames.

The package turns raw chatbot logs (sessions, messages, delivery events, intent
searches, buttons and catalogue exports) into the indicators a monthly report
needs: audience and push reach, survey scores, the non-understanding rate,
content and topic rankings, catalogue changes and a consolidated indicator
table.

Layout:

* ``functions`` - Column expressions (user keys, period bounds, text cleaning,
  label formatting, flag parsing, availability extraction).
* ``operators`` - reusable DataFrame operators (keep-first deduplication,
  sequence look-ahead, totals rows, top-k).
* ``sources`` - table loading, typed extracts and idempotent sinks.
* ``plans`` - the metric jobs, one module per report.
* ``streaming`` - incremental versions of the daily counters and the message
  deduplication, restartable from a checkpoint.
* ``jobs`` - one entry point per query taking ``(spark, tables_dir)``.
"""

from parlastat.period import Period

__version__ = "0.1.0"
__all__ = ["Period"]
