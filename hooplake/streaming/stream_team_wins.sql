-- The live standings after the whole history has streamed in, in no particular order.
-- uses: season_standings
SELECT game_season, team_id, wins, losses FROM season_standings
