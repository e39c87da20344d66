"""Readers for the fact, balance and lookup tables and for the landed feed."""
