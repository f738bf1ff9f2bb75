"""Models trained on the datasets. No row is scored by a model that was trained on its label."""
