"""Jobs that clean sales rows and the partner feed."""
