"""Data quality audits that find invalid, inconsistent or suspicious rows."""
