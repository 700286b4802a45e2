"""Reusable DataFrame operators: relational helpers, nested-data unnesting,
connected components and data-quality checks."""
