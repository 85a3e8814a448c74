"""Readers and writers: typed table scans, the envelope decoder and JSON export."""
