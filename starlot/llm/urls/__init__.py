"""URL allow and block rules, matched using a Bloom filter cascade."""
