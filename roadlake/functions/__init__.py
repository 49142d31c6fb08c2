"""Column functions: payload text and JSON, record ids, times, positions, distances and arrival tests."""
