"""Analyses of the stock ledger and the stored inventory."""
