"""Helpers that build rows for tests and compare results."""
