"""Word counts, count lookups and trending words for posts."""
