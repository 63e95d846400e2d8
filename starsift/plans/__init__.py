"""Batch jobs that compose operators, write the results and report on them."""
