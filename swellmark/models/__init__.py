"""Statistical models trained on the readings."""
