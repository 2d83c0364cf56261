"""Register, land and load incoming workbook files as price book versions."""
