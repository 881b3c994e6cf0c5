"""Readers and writers for input tables, file exports, persistent tables and checkpoints."""
