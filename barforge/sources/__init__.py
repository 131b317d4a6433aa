"""Readers and writers: broker candles, archive day files, macro quotes, ingest logs, stored bars."""
