"""End-to-end jobs that read the store and write tables: the nightly run, publishing, backfill and refresh."""
