"""Readers for the governance tables and the shared business tables."""
