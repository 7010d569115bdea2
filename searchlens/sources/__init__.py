"""Readers of the log tables and landing files, and the text and table sinks."""
