"""Column expressions for calendar months, exact monetary arithmetic, string parsing and the incentive rules."""
