"""Operators that turn raw web text into training data: filters, duplicates, mixing, packing."""
