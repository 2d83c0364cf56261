"""Data I/O: declared tables, record files, scratch storage and atomic publishing."""
