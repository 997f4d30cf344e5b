"""Reading and writing tables, archives, record folders and streams."""
