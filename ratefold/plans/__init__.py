"""Composed jobs: the table store and the end-to-end pipelines of both tracks."""
