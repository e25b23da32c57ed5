"""Readers for landed data and lake tables, and table writers."""
