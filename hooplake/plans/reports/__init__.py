"""Analytical reports built on the season tables."""
