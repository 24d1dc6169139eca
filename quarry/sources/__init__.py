"""Readers and writers for corpora, topics, judgments, runs and result files."""
