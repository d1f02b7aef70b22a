"""Operators that prepare text, web and embedding collections for model training."""
