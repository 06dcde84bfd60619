"""Operators for preparing language-model training data from a table of documents."""
