"""Reusable DataFrame operators: ranking, filters and counts, reports, text similarity, ALS, seat graphs."""
