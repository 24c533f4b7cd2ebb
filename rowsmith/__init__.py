"""rowsmith: record-oriented ETL and analytics on Spark DataFrames.

The package is organised by what a piece of code does:

* ``sources``   -- typed table loading, file formats, warehouse tables.
* ``functions`` -- column expressions (text, parsing, record rendering, payload decoding).
* ``operators`` -- DataFrame-to-DataFrame operators (joins, nesting, aggregates, ordering, audits).
* ``plans``     -- end-to-end batch jobs over the trade tables, the request log, taxi messages and documents.
* ``streaming`` -- Structured Streaming jobs with event-time windows, de-duplication and checkpointed sinks.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
