"""Dropout prediction: model inputs, training, scoring and experiments."""
