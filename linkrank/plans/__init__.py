"""Whole jobs: ranking runs over adjacency text, edge tables and saved states, and reports."""
