"""Bronze, silver and gold tables for a food-delivery business, plus downstream analytics."""

__version__ = "0.1.0"
