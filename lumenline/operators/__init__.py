"""Reusable DataFrame operators: bag difference, keyed change sets, validation and id numbering."""
