"""Structured Streaming jobs. Each keeps a checkpoint and writes every batch idempotently."""
