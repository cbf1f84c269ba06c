"""Jobs that read and write tables: loads, backfills, rewrites, views."""
