"""Data quality checks for the stored tables, which enforce no key constraints and accept any appended rows."""
