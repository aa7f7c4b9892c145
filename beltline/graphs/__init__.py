"""Graph algorithms over many independent graphs held in one DataFrame."""
