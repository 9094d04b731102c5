"""Curated tables and reports as DataFrame plans."""
