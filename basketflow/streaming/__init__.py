"""Structured Streaming jobs that keep typed orders and daily aggregates current.

Raw feed rows arrive as files; progress lives in the stream's checkpoint, so
a stopped job restarts where it left off. Sinks replace rows by key, which
makes a replayed micro-batch harmless.
"""
