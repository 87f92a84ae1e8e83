"""DataFrame-to-DataFrame building blocks of the cleaning, training and lookup jobs."""
