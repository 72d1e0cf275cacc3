"""Reusable DataFrame operators: eligibility, lookups, range joins, resolution and ranking."""
