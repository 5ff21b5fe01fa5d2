-- The raw stat records with one plain column per nested field.
SELECT file_name, snapshot_date, record.id, record.min,
       record.ast, record.blk, record.dreb, record.oreb, record.reb, record.stl, record.pf, record.pts, record.turnover,
       record.fga, record.fgm, record.fg_pct, record.fg3a, record.fg3m, record.fg3_pct,
       record.fta, record.ftm, record.ft_pct,
       record.game.id AS game_id, record.game.date AS game_date, record.game.season AS game_season,
       record.game.period AS game_period, record.game.postseason AS game_postseason,
       record.game.status AS game_status, record.game.time AS game_time,
       record.game.home_team_id AS game_home_team_id, record.game.home_team_score AS game_home_team_score,
       record.game.visitor_team_id AS game_visitor_team_id, record.game.visitor_team_score AS game_visitor_team_score,
       record.player.id AS player_id, record.player.first_name AS player_first_name,
       record.player.last_name AS player_last_name, record.player.position AS player_position,
       record.player.team_id AS player_team_id, record.player.height_feet AS player_height_feet,
       record.player.height_inches AS player_height_inches, record.player.weight_pounds AS player_weight_pounds,
       record.team.id AS team_id, record.team.abbreviation AS team_abbreviation, record.team.city AS team_city,
       record.team.conference AS team_conference, record.team.division AS team_division,
       record.team.full_name AS team_full_name, record.team.name AS team_name
FROM stat_records
