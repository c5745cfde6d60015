"""Learn thresholds, labels and mask rules from logs."""
