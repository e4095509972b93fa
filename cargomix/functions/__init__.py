"""Column expressions: pure functions from columns to columns that start no job."""
