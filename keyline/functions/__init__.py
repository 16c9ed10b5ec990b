"""Column expressions: decoding, tokenizing, parsing and rendering."""
