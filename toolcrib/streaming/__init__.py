"""Structured Streaming jobs for incoming request lines and item records.

No job sets a watermark, because rows can arrive days late and must still be included. Each micro-batch is
published together with its batch ID, so replaying a batch after a restart is idempotent.
"""
