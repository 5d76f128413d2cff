"""Readers for files and lake folders, and the namespaces in which tables are stored."""
