"""Readers for the input tables and delivered files."""
