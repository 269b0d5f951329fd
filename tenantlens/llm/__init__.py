"""Operators that prepare a document collection for training language models."""
