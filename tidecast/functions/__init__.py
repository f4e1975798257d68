"""Column expressions shared by the operators: calendars, numerics, random draws."""
