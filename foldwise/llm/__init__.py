"""Preparing text corpora for language-model training.

One module per operator: pseudonyms for personal data, mixing sources to target weights,
quality rules, license classification, secret scans, chat formatting, main text of web
pages, packing into token sequences, nearest neighbours and near-duplicate groups.
Nothing else in the library imports this package.
"""
