"""Multi-step pipelines that read and write files and tables."""
