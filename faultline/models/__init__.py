"""The five fault classifiers, their shared training set and model persistence."""
