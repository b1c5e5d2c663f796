"""tarpit: Spark-native analytics for SSH/Telnet honeypot logs.

The package turns raw sensor logs into a masked, enriched and classified
event archive, and answers feed, search, dashboard, session-ranking and
campaign questions over it. Every job is a DataFrame transformation, so
the same code runs in batch and inside Structured Streaming micro-batches.

Layout:

- ``functions``: column expressions (address masking, time parsing, rule
  catalogues, text tokens).
- ``sources``: readers for the raw tables and the archive sinks.
- ``operators``: DataFrame -> DataFrame jobs grouped by area.
- ``plans``: end-to-end jobs that read a folder of tables and return a
  result DataFrame.
- ``streaming``: Structured Streaming jobs with checkpointed state.
"""

DEFAULT_AS_OF = "2026-04-27T00:00:00Z"
