"""Statistical estimates and machine learning models over silver events."""
