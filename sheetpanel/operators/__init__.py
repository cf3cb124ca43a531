"""Reusable DataFrame transformations for sheet extraction, reshaping and reconciliation."""
