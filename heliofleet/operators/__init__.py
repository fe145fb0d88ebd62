"""Analyses implemented as DataFrame transformations. Callers handle reading and writing tables."""
