"""Column expressions: item list parsing, order dates, prices and load stamps."""
