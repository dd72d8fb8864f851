"""Input tables, and readers that parse landed files into rows."""
