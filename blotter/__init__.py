"""Spark jobs over an offence-code catalog and a delivered incident feed.

The catalog and the feed arrive as raw text lines. The loaders in
``blotter.sources`` split them into typed tables and set malformed lines
aside; ``blotter.operators`` holds the DataFrame building blocks (prefix
groups, catalog matching, reports, batching, sketches, models);
``blotter.plans`` wires them into jobs that read a folder of tables; and
``blotter.streaming`` runs the per-delivery jobs with Structured Streaming.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
