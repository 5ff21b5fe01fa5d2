"""Gold layer: game results and the player and team season tables."""
