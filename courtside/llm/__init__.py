"""Text-corpus preparation: dedup, scans, scoring, search and packing.

Nothing else in the library imports this subpackage.
"""
