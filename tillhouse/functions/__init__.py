"""Column expressions: dates, text, money, CSV cells and row comparison."""
