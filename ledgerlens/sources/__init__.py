"""Readers and writers: history tables, the payment topic and report sinks."""
