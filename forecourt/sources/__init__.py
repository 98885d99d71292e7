"""Readers for deliveries and stored tables, and writers for file and SQL database targets."""
