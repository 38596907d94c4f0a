"""Runnable jobs: read tables from a folder, chain operators, write results."""
