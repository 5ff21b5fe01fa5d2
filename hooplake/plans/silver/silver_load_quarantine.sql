-- What became of each pending row in a merge that sets conflicting ids aside.
-- uses: hashed_history, batch_rows
WITH pending AS (
    SELECT *, id IS NULL OR id_uses > 1 AS conflicting FROM batch_rows WHERE origin = 'snapshots'
)
SELECT ingestion_date, id, source_key, hashed,
       CASE WHEN conflicting THEN 'quarantined'
            WHEN hashed IN (SELECT hashed FROM hashed_history) THEN 'known'
            WHEN EXISTS (
                SELECT 1 FROM pending earlier
                WHERE earlier.hashed = pending.hashed AND NOT earlier.conflicting
                  AND earlier.ingestion_date < pending.ingestion_date
            ) THEN 'known'
            ELSE 'inserted' END AS outcome
FROM pending
