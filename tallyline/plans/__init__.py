"""Batch jobs: each reads and validates its input, runs the operators and writes its output."""
