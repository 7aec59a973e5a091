"""Incremental and streaming upkeep of the current order state and hourly demand."""
