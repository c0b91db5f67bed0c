"""Readers and writers of the service's data formats."""
