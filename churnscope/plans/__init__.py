"""Jobs over a folder of raw exports: each function takes (spark, source_dir)."""
