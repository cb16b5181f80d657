"""Imagery jobs: image metadata, file name lists, annotation samples and settings timelines."""
