"""DataFrame operators: splits, scalers, linear models, k-means, text features, metrics."""
