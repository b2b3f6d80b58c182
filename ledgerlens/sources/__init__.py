"""Readers with declared schemas, the prepared-table store and exports."""
