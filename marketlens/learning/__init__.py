"""Machine learning models: buyer clustering, three risk classifiers and product recommendations."""
