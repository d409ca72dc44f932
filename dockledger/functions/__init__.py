"""Column expressions for parsing spreadsheet text and formatting results."""
