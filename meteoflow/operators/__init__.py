"""Reusable DataFrame operators: landing health, typed readings, point rules, metadata."""
