"""Column-expression helpers: calendar arithmetic, row-wise maths, parsing and hashing."""
