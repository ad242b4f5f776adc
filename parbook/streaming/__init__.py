"""Incremental upkeep of the rates table from responses as they land."""
