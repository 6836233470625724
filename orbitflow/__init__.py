"""orbitflow: Spark-native processing of drift-tube detector readout data.

Packed 64-bit readout words arrive as binary records on a message topic or in
recorded run files. The package decodes them into hits with column
expressions, counts channel occupancy, selects trigger hits, builds events,
and publishes JSON documents, on stored tables and on Structured Streaming
micro-batches alike.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
