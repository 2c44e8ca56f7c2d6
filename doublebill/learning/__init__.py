"""Models trained on watch data: recommendations, rating prediction, propensity scores, segments and film embeddings."""
