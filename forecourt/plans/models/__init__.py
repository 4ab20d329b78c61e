"""Statistical models for objective setting, peer selection, risk detection and programme evaluation."""
