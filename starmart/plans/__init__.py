"""Compositions of the operators: star schemas, serving tables and whole jobs."""
