"""Structured Streaming jobs over a text topic: publish, consume exactly once, running word count.

Sources and sinks are arguments: a Kafka topic where the connector is
installed, or an append-only folder of Parquet files (the file source and
file sink, which commit through a metadata log and so write exactly once).
Every query keeps its progress in a checkpoint folder and resumes from it.
"""
