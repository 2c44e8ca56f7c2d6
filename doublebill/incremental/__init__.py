"""Incrementally maintained tables that write only each batch's changes. Shared by batch and streaming jobs."""
