"""Declared tables: templates with run variables, column groups, unions, transforms and outputs."""
