"""Load item records into the catalog tables."""
