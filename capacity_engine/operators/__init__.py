"""DataFrame operators: estimates, planning, quota, fetch audit and data quality."""
