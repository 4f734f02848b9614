"""DataFrame operators grouped by topic; column names are always arguments."""
