"""Post-load validation and integrity checks for the catalog. None of them modifies a table."""
