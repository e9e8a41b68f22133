"""Approximate analytics using sketches and samples whose size does not grow with order volume."""
