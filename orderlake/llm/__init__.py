"""Preparation of training text: identify, filter, de-duplicate, tokenize, pack."""
