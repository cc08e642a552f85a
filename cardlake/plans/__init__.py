"""Composed warehouse jobs: bronze, silver and gold loads, retired variants and reports."""
