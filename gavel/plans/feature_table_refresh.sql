{training_features}
