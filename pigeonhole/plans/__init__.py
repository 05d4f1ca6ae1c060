"""Migration plans: table-to-document mappings and retention policies."""
