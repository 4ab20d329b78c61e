"""Audits for data quality issues and for sales practices that distort the payout."""
