"""Readers for raw exports and writers for job results."""
