"""Column expressions for email addresses, bodies, identifiers, ratios and timestamps."""
