"""Data quality checks on the stored history: out-of-range values, faulty sensors, gaps and late arrivals."""
