"""Jobs that turn a raw text corpus into training data: cleaning, deduplication, safety, mixing and search."""
