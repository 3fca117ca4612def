"""Table-level operators reused by the reports."""
