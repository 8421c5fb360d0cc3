"""Read-only reports on the sales data and the star schema."""
