"""Web-shop table jobs over whole tables."""
