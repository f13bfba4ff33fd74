"""Approximate nearest neighbour search by inner product, using multi-index hashing of learned binary codes."""

from riskloom.llm.neighbours.index import HashIndex, build_index

__all__ = ["HashIndex", "build_index"]
