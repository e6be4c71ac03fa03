"""plans of the invoice audit."""
