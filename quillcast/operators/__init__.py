"""Relational operators: series shaping, cleaning, bounds, distributions, sampling, metrics."""
