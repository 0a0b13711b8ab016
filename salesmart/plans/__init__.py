"""Whole jobs: the star schema, the warehouse refresh and its variants, ready-to-run jobs."""
