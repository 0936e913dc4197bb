"""Latency and throughput of the stream and batch jobs."""
