"""Readers for the input tables and the stored-table layer."""
