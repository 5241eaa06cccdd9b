"""Column-to-column rules: text cleaning, parsing, keywords, names and sizes."""
