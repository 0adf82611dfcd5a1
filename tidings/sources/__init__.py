"""Readers for the stored tables and the message log, in batch and as streams."""
