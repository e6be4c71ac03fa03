"""streaming of the invoice audit."""
