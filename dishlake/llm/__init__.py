"""Text preprocessing for LLM training. Nothing else in the library depends on this package."""
