"""Structured Streaming jobs over the landing area.

Sources are file streams (new files only, offsets in the checkpoint).
Sinks are replay-safe: every micro-batch writes into partitions named by
its batch id with dynamic overwrite, so a replayed batch replaces exactly
its own output and a restart from the checkpoint neither loses nor repeats
a landing.
"""
