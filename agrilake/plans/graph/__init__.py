"""Property graph of farms, devices and readings, stored as a node table and an edge table."""
