"""Reusable column expressions and JSON checks."""
