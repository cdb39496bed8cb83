"""Exact, deterministic statistics on tables of any size."""
