"""End-to-end jobs: the interval sync, its variants and the account backfill."""
