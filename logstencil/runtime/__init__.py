"""Session setup, shared scratch storage, file system access and other general Spark utilities."""
