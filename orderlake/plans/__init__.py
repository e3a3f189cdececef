"""End-to-end jobs: the document reload, the dashboard and store merges."""
