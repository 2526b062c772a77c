"""Recommendation models trained on the prepared sessions."""
