"""Column functions: date text, item JSON and issuer text."""
