"""Whole jobs (path in, path out) and ready-made queries over a folder of tables."""
