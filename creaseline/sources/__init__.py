"""Readers and writers for feed tables, CSV files, stored tables and relational databases."""
