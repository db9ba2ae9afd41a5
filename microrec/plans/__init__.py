"""End-to-end jobs (path to path) and named queries over a folder of input tables."""
