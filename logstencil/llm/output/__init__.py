"""Mix data sources and write token files for training."""
