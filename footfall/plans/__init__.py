"""The batch jobs that keep a warehouse up to date: the daily run, merges, refreshes and backfills."""
