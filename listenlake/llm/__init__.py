"""Operators that turn web pages, documents and chats into training data for language models.

Nothing else in the library depends on this package. Each operator either adds columns to its input,
overwriting any with the same name, or reads only its documented columns and ignores the rest.
"""
