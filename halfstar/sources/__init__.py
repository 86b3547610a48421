"""Readers and writers for typed tables, delimited text, scratch tables and versioned outputs."""
