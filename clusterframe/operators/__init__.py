"""DataFrame operators: points, k-means, replay, evaluation and plot data."""
