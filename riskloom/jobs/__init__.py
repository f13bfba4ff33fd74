"""Batch jobs. Each reads its inputs from storage, persists its outputs and is safe to rerun."""
