"""Readers: stored Parquet tables and raw landing files."""

from paylens.sources.tables import read_orders, read_payments, read_states, read_table

__all__ = ["read_orders", "read_payments", "read_states", "read_table"]
