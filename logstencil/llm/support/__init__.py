"""Array, tokenization and DataFrame helpers shared by the corpus operators."""
