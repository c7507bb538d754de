"""Native column expressions for text, JSON, vectors and scores."""
