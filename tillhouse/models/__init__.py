"""Machine learning jobs trained on the silver layer and dimension tables."""
