"""Reusable DataFrame operators: aggregates, windows, joins and sampling."""
