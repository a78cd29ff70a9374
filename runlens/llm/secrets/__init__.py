"""Detect and redact credentials in text.

High-recall patterns extract candidates (``candidates``), and a random forest trained on labelled findings filters out
false positives: checksums, identifiers, placeholders and long words (``forest``, ``scan``). Until a team has reviewed
findings of its own, it can train on synthetic ones (``starter``).
"""
