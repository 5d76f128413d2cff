"""Flows that build, test and write a set of tables together, and chains of those flows."""
