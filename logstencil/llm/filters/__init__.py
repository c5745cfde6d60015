"""Document filters for quality, licensing and benchmark contamination."""
