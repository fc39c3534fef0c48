"""Operators that turn web pages and documents into training text for language models."""
