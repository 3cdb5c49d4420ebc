"""Brute-force reference implementations used to verify the corpus operators."""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations

import numpy as np


def reference_text_stats(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    ngrams = [tuple(words[n : n + 5]) for n in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        n + k for n, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 10 or 100 * len(repeated) > 20 * len(words),
    )


def reference_removal_masks(rows, window):
    """Return a boolean mask of the bytes to remove for each (doc_id, text) pair."""
    encoded = {(doc_id, text): (text or "").encode() for doc_id, text in rows}
    min_ids = {}
    for (doc_id, _), data in encoded.items():
        for i in range(len(data) - window + 1) if doc_id is not None else ():
            min_ids[data[i : i + window]] = min(
                min_ids.get(data[i : i + window], doc_id), doc_id
            )
    masks = {key: np.zeros(len(data), bool) for key, data in encoded.items()}
    for (doc_id, text), data in encoded.items():
        for i in range(len(data) - window + 1) if doc_id is not None else ():
            if min_ids[data[i : i + window]] < doc_id:
                masks[doc_id, text][i : i + window] = True
    return masks


def reference_duplicate_classes(rows):
    words = [(text or "").lower().encode().split() for _, text in rows]
    shingles = [
        Counter(tuple(w[n : n + 5]) for n in range(max(len(w) - 4, 1))) for w in words
    ]
    sizes, labels = [counts.total() for counts in shingles], list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        intersection = (shingles[a] & shingles[b]).total()
        if 5 * intersection >= 4 * (sizes[a] + sizes[b] - intersection):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    id_labels = [
        (doc_id, label)
        for (doc_id, _), label in zip(rows, labels)
        if doc_id is not None
    ]
    min_ids = {label: doc_id for doc_id, label in sorted(id_labels, reverse=True)}
    return Counter(
        (doc_id, min_ids.get(label)) for (doc_id, _), label in zip(rows, labels)
    )
