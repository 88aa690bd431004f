"""DataFrame-to-DataFrame operators: reports, features, cleaning, metrics and sketches."""
