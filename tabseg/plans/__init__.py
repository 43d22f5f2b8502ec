"""Whole jobs and the named jobs over the project's tables."""
