"""Reusable catalog operators: pure functions from a Catalog to a lazy DataFrame."""
