"""Analyses implemented as DataFrame transformations."""
