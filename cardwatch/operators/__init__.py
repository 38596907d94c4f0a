"""Monitoring operators: lazy ``DataFrame -> DataFrame`` functions."""
