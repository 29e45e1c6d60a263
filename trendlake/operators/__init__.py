"""Reusable relational building blocks: keyed merges, top-k, exact and sketch quantiles, profiles."""
