"""Bronze layer: page downloads, the request log, dated snapshots and the landing folder."""
