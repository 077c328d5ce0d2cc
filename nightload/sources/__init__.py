"""Readers and writers: source databases, manifests, landed files and warehouse tables."""
