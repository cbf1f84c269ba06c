"""Readers and writers: the landing zone, the state table and work folders."""
