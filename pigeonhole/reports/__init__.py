"""Reports on documents, deadlines, addresses and the transport network."""
