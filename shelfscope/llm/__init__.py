"""Operators that turn web pages and raw documents into training data for language models.

See `README.md` in this folder for a list. The rest of the library does not depend on this package.
"""
