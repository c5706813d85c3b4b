"""Statistical fitting and resampling, and machine learning models trained on tender text."""
