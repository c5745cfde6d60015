"""Writers and matching readers for template lists and tables."""
