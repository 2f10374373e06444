"""DataFrame-to-DataFrame operators of the sync, the backfill and the reports."""
