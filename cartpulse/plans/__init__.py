"""Batch jobs. Each has a DataFrame transformation and an entry point that reads a data folder."""
