"""Column expressions shared by the operators: interval lengths, UTC time text, report text."""
