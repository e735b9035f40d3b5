"""Batch jobs that validate their input, chain operators and write the results."""
