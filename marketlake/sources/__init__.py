"""Readers of landed payloads and writers of staged and warehouse tables."""
