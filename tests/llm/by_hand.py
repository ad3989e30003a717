"""Simple, unoptimized reference implementations that the operators are tested against."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").encode().lower().decode())


def repeated_ngram_positions(words: list, n: int) -> set[int]:
    """Return the word positions covered by n-grams that occur more than once."""
    ngrams = [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]
    counts = Counter(ngrams)
    return {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(n)
    }


def word_shingles(text: str | None, shingle_size: int) -> frozenset[tuple]:
    words = split_lowercase_words(text)
    starts = range(max(len(words) - shingle_size + 1, 1)) if words else []
    return frozenset(tuple(words[start : start + shingle_size]) for start in starts)


def near_duplicate_clusters(
    texts: dict[int, str | None], shingle_size: int, threshold_pct: int
) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component, using all-pairs Jaccard similarity."""
    shingles = {
        doc_id: word_shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    clusters = {doc_id: doc_id for doc_id in texts}
    for a, set_a in shingles.items():
        for b, set_b in shingles.items():
            if (
                a < b
                and set_a
                and 100 * min(len(set_a), len(set_b))
                >= threshold_pct * max(len(set_a), len(set_b))
            ):
                overlap = len(set_a & set_b)
                if 100 * overlap >= threshold_pct * (len(set_a) + len(set_b) - overlap):
                    low, high = sorted((clusters[a], clusters[b]))
                    clusters = {
                        doc_id: low if label == high else label
                        for doc_id, label in clusters.items()
                    }
    return clusters


def conversation_summaries(rows: list[tuple]) -> list[tuple]:
    """Return each conversation's ID, turn count, transcript checksum, and assistant text length and checksum."""
    conversations, summaries = defaultdict(list), []
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        assistant_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        summaries.append(
            (
                conv_id,
                len(turns),
                sha256(transcript),
                len(assistant_text),
                sha256(assistant_text),
            )
        )
    return summaries
