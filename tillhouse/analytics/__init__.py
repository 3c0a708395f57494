"""Reports on sales and sales history."""
