"""Composed jobs: a dashboard tab's numbers, per-unit views and batch change application."""
