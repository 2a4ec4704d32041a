"""End-to-end plans: scoring, evaluation and the per-query jobs over landing tables."""
