"""Fitted model artifacts (preprocessing, forests, releases) and their training code."""
