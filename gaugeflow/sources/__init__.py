"""Readers and writers for input tables, the CSV archive and atomically published outputs."""
