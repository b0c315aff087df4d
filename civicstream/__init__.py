"""civicstream: city-telemetry analytics on Spark.

Four device feeds (bus GPS, traffic signals, air quality, smart meters) land as
message-topic records. The library validates them and routes rejects to a
dead-letter table, enriches pings from lookup tables, aggregates energy and air
quality over event-time windows, and runs three stateful incident detectors
(gridlock, bus bunching, air-quality emergencies), in batch and as Structured
Streaming jobs.
"""

__version__ = "0.1.0"
