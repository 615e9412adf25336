"""Structured Streaming jobs that incrementally update tables as input files arrive.

Rows can arrive weeks late and must never be dropped, so watermarks cannot be used to evict streaming state. State that
would grow over time is stored in the output table instead: each micro-batch is aggregated independently and written
as a delta layer. The batch ID is recorded in the same commit, which makes replays idempotent.
"""
