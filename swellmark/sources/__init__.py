"""Readers and writers for tables, text files and binary station files."""
