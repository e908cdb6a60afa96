"""Readers for tables, CSV training files and the line stream."""
