"""Distributed fare models: boosted trees with patience, search, scoring."""
