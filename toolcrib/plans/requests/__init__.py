"""Parse customer requests. Request text is always treated as data and is never interpolated into a query."""
