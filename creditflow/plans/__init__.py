"""The credit domain: feature blocks, training tables, models and scoring."""
