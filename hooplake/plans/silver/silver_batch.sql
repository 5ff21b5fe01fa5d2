-- The pending snapshots as typed, de-duplicated and fingerprinted history rows.
-- uses: batch_rows
SELECT * EXCLUDE (origin, id_uses, accepted) FROM batch_rows WHERE origin = 'snapshots'
