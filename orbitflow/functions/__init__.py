"""Column expressions and constants shared by every operator."""
