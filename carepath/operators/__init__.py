"""Reusable operators: staging, code normalisation, joins, keys and checks."""
