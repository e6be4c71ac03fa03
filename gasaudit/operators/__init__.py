"""operators of the invoice audit."""
