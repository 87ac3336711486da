"""Substring deduplication with suffix arrays: remove text that occurs earlier in the corpus."""
