"""DataFrame -> DataFrame operators over payloads and the state table."""
