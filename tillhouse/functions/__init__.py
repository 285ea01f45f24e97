"""Column expressions for JSON values, CSV text, money, dates and text. None of them use Python UDFs."""
