"""Reading landed API tables, flattening their payloads, and writing tables."""
