"""Operators for preparing language-model training text.

Tokens in a compressed index, source mixing, toxicity, near-duplicates, personal data, secrets,
benchmark overlap, URL verdicts and quality. Nothing outside this package imports it.
"""
