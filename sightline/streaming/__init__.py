"""Structured Streaming jobs: incremental staging of exports as their files arrive."""
