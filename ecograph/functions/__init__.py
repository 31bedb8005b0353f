"""Column expressions: time parsing, text cleaning, reply parsing, geometry, embeddings."""
