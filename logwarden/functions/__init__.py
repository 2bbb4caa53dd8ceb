"""Column expressions: the access log grammar and the casts of its fields."""
