"""Whole jobs: read the raw tables of a folder, run the operators, write or return results."""
