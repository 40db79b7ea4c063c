"""Jobs that profile and audit the ratings."""
