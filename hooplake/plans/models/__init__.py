"""Ratings, forecasts and other statistical models of teams and players."""
