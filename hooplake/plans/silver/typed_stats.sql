-- Stat records under the history's names and types, in the history's column order.
-- uses: raw_records
SELECT origin, snapshot_date,
       TRY_CAST(record ->> '$.ast' AS INT) AS ast,
       TRY_CAST(record ->> '$.blk' AS INT) AS blk,
       TRY_CAST(record ->> '$.dreb' AS INT) AS dreb,
       TRY_CAST(record ->> '$.fg3_pct' AS DECIMAL(5, 2)) AS fg3_pct,
       TRY_CAST(record ->> '$.fg3a' AS INT) AS fg3a,
       TRY_CAST(record ->> '$.fg3m' AS INT) AS fg3m,
       TRY_CAST(record ->> '$.fg_pct' AS DECIMAL(5, 2)) AS fg_pct,
       TRY_CAST(record ->> '$.fga' AS INT) AS fga,
       TRY_CAST(record ->> '$.fgm' AS INT) AS fgm,
       TRY_CAST(record ->> '$.ft_pct' AS DECIMAL(5, 2)) AS ft_pct,
       TRY_CAST(record ->> '$.fta' AS INT) AS fta,
       TRY_CAST(record ->> '$.ftm' AS INT) AS ftm,
       record ->> '$.id' AS id,
       CASE WHEN regexp_full_match(record ->> '$.min', ' *[+-]?[0-9]+(\.[0-9]*)? *')
            THEN TRY_CAST(split_part(record ->> '$.min', '.', 1) AS INT) END AS min,
       TRY_CAST(record ->> '$.oreb' AS INT) AS oreb,
       TRY_CAST(record ->> '$.pf' AS INT) AS pf,
       TRY_CAST(record ->> '$.pts' AS INT) AS pts,
       TRY_CAST(record ->> '$.reb' AS INT) AS reb,
       TRY_CAST(record ->> '$.stl' AS INT) AS stl,
       TRY_CAST(record ->> '$.turnover' AS INT) AS turnover,
       record ->> '$.team.abbreviation' AS team_abbreviation,
       record ->> '$.team.city' AS team_city,
       record ->> '$.team.conference' AS team_conference,
       record ->> '$.team.division' AS team_division,
       record ->> '$.team.full_name' AS team_full_name,
       record ->> '$.team.id' AS team_id,
       record ->> '$.team.name' AS team_name,
       record ->> '$.player.first_name' AS player_first_name,
       record ->> '$.player.id' AS player_id,
       record ->> '$.player.last_name' AS player_last_name,
       record ->> '$.game.date' AS game_date,
       record ->> '$.game.home_team_id' AS game_home_team_id,
       TRY_CAST(record ->> '$.game.home_team_score' AS INT) AS game_home_team_score,
       record ->> '$.game.id' AS game_id,
       TRY_CAST(record ->> '$.game.period' AS INT) AS game_period,
       TRY_CAST(record ->> '$.game.postseason' AS BOOLEAN) AS game_postseason,
       TRY_CAST(record ->> '$.game.season' AS INT) AS game_season,
       record ->> '$.game.status' AS game_status,
       record ->> '$.game.time' AS game_time,
       record ->> '$.game.visitor_team_id' AS game_visitor_team_id,
       TRY_CAST(record ->> '$.game.visitor_team_score' AS INT) AS game_visitor_team_score
FROM raw_records
WHERE dataset = 'stats'
