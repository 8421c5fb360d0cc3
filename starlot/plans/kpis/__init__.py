"""Jobs that report business KPIs."""
