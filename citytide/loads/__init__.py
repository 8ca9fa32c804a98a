"""Jobs that load responses from the landing zone into a warehouse and maintain its tables."""
