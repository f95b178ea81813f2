"""Readers and writers: tables, the feed topic, the snapshot log, the fact table, CSV reports."""
