"""Exact analyses beyond the standard reports: rankings, trends, demand and lateness."""
