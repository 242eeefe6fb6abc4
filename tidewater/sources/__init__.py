"""Readers and writers: stored tables, raw analyzer exports, sinks."""
