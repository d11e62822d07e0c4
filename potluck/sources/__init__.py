"""Readers and writers for recipe CSV files, JSON messages and batch files."""
