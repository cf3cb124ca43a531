"""Exact analyses of sheets, releases and weekly counts, implemented as DataFrame transformations."""
