"""Jobs that turn crawled text, pages and embeddings into language-model training data."""
