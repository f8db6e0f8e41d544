"""Ingestion of search results, response pages and JSON lines into the landing table."""
