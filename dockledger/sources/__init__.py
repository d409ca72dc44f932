"""Readers and writers for tables, workbooks, JSON documents and versioned folders."""
