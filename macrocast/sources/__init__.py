"""Readers of the raw stores and writers of derived tables.

Nothing is downloaded here: the sources are Spark jobs over
landed data: quote feeds, statistical JSON payloads, landed CSV lines and a
revised observation store.
"""
