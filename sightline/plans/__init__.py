"""Whole jobs and named queries over a data-set folder."""
