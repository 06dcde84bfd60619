"""Readers and writers for the catalog's inputs and outputs."""
