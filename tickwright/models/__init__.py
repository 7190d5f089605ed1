"""Statistical models fitted to trades."""
