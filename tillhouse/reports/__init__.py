"""Read-only reports on sales, products and traffic."""
