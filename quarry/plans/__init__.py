"""End-to-end plans: retrieval pipelines and evaluation experiments."""
