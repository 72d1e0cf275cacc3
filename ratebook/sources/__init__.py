"""Readers and writers of the raw extracts and of the reporting model."""
