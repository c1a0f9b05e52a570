"""Incremental maintenance of the fact table and its revenue roll-ups."""
