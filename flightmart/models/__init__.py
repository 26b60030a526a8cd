"""Statistical models of delays and incidents."""
