"""Quality filtering using text statistics and a decision list learned from labelled documents."""
