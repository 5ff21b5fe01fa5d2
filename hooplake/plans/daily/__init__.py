"""The daily pipeline that runs all stages under one storage root."""
