"""Structured Streaming versions of the ledger, request-log, fever and hospital jobs.

Every job keeps its progress in a checkpoint folder, so a stopped job restarts where
it left off. Sinks are exactly-once: a file sink with its own commit log, a changelog
folder written per micro-batch id with overwrite (a replayed batch replaces its own
output), or a key-level insert-only load (a replayed batch finds its keys loaded).
"""
