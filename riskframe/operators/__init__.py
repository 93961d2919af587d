"""DataFrame operators: cohort, profiles, splits, preprocessing, trees, metrics, scoring, text, training."""
