"""Load raw feeds into typed tables and merge change feeds into the dealer register and objectives."""
