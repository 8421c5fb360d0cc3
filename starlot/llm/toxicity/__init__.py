"""Toxicity scoring with gradient-boosted trees over dense text features."""
