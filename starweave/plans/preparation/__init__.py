"""Jobs that transform raw deliveries into training datasets and features."""
