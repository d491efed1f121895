"""Readers and writers for input tables, trip CSV files, published tables and scratch storage."""
