"""End-to-end batch jobs: read the raw tables, build, and write tables."""
