"""Structured Streaming jobs over message envelopes.

Sources yield the envelope columns (key, value, topic, partition, offset,
timestamp) from a message broker or from a landing folder of message files,
so every job runs unchanged on either.  Progress lives in a checkpoint under
the application's shared folder; sinks are idempotent per micro-batch, so a
restart or a replayed batch never duplicates output.
"""
