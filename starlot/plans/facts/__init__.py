"""Jobs that build, migrate and export the fact table."""
