"""Reusable DataFrame operators: deduplication, calendars, fills, runs, ranks and checks."""
