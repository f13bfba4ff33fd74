"""Stroke-risk screening on Spark: cleaning, training, evaluation, batch and streaming scoring, and reporting."""

__version__ = "0.1.0"
