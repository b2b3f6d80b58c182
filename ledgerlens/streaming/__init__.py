"""Structured Streaming jobs that keep stored tables current as the transaction log arrives."""
