{{obs_ingest}}
