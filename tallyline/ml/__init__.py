"""Fitting, tuning, scoring and evaluating models with MLlib."""
