"""Column expressions used by every job: dates, money, times and JSON fields."""
