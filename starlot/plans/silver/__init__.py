"""Jobs that build the silver layer."""
