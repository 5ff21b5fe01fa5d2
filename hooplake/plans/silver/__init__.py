"""Silver layer: the typed, append-only version history of every stat line."""
