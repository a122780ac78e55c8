"""Column expressions: integer validity, day parsing, reply shapes, spelling keys."""
