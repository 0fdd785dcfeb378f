"""Reading raw feeds and stored series, and writing results."""
