"""Maintenance and export of the loaded catalog."""
