"""An exact Jaccard self-join of documents on their word n-grams."""
