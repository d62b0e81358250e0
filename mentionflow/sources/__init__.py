"""Readers, writers and list parsers."""
