"""Column expressions for money, dates, loan statuses and raw input parsing."""
