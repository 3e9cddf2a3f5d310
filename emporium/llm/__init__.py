"""Operators that prepare text for training language models, and the queries that apply them.

Nothing else in the library imports this package."""
