"""Column expressions shared by the operators: status bands, missing-value tests, keyed draws."""
