"""The track topic and the streaming jobs: live feed and incremental response ingest."""
