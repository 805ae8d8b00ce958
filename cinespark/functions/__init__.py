"""Column expressions: id, year and rating checks, text squashing, genre decoding, tokens, seats."""
