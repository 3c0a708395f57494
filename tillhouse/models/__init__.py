"""Statistical models of sales."""
