"""Readers for the raw tables, with their schemas stated up front."""
