"""Whole jobs and report entry points over the input tables."""
