"""Declared schemas and readers for the landed tables and their streams."""
