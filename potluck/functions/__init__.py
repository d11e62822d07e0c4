"""Column expressions: text cleaning, JSON decoding and vector access."""
