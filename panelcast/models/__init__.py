"""Assumption checks, uncertainty estimates and learned replacements for the method's manually set parameters."""
