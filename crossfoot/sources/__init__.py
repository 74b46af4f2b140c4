"""Readers for source and target data: tables, SQL, file drops and paginated APIs."""
