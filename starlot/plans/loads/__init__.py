"""Jobs that run end-to-end warehouse loads."""
