"""Data model: sheet fields, table schemas and catalog integrity constraints."""
