"""Analyses of the graphs that link farmers, retailers and ledger rows."""
