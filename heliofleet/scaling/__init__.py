"""Utilities for handling data skew when one plant, inverter or file dominates the input."""
