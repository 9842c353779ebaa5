"""DataFrame-to-DataFrame operators: cleaning, splitting, scoring, links, updates and training."""
