"""Column expressions: number parsing, geometry, distances and text forms."""
