"""DataFrame operators of the loan book and the rate table."""
