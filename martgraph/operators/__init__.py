"""Operators: reusable DataFrame building blocks (versions, constraints, upserts, graphs)."""
