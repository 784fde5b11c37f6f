"""Streaming jobs: block-file ingest, live inventory replay, hourly change counts."""
