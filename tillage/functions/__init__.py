"""Column expressions that behave the same under any session time zone or ANSI setting."""
