"""Payout jobs: statements, summaries, restatements, what-if pricing and cost allocation."""
