"""Operators that turn raw documents, web pages and chat logs into training data for language models.

Nothing else in the library imports this package.
"""
