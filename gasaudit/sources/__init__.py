"""sources of the invoice audit."""
