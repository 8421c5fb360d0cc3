"""Jobs that build and audit the dimensions."""
