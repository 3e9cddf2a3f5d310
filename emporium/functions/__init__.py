"""Column expressions: parsing, text cleaning and calendar arithmetic."""
