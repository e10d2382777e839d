"""Column functions: value text, time text and JSON text."""
