"""Graph analytics and machine learning models built on reviews and tags."""
