-- The player table after a run over the loads before December and another over all loads.
-- uses: gold_player_stats, gold_player_stats over history_before_december as first_run
SELECT *
FROM (
    SELECT * FROM (SELECT *, 1 AS last_run FROM first_run UNION ALL SELECT *, 2 FROM gold_player_stats)
    QUALIFY count(*) OVER (PARTITION BY last_run, source_key) = 1
)
QUALIFY last_run = max(last_run) OVER (PARTITION BY source_key)
