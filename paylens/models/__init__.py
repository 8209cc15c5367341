"""Models fitted on full tables: regression, trees, neural networks, nearest neighbours, clustering, factor models."""
