"""Corpus operators: preparing text and web data for training language models."""
