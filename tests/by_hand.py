"""Simple, unoptimized reference implementations that the Spark code is tested against."""

from __future__ import annotations

import json
import math
import re
import string
import unicodedata
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable
from fractions import Fraction
from itertools import groupby

VALENCES = {
    "good": 2.0,
    "great": 3.1,
    "fine": 0.2,
    "okay": 0.0,
    "bad": -2.5,
    "slow": -2.0,
    "naïve": -0.8,
    "no": -1.2,
}
MODIFIERS = {
    "very": "booster",
    "barely": "damper",
    "not": "negator",
    "don't": "negator",
    "no": "negator",
}
STOP_WORDS = ("the", "and", "of", "not", "but", "very", "don", "t")


def group_by(rows: Iterable, key: Callable[..., Hashable]) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def tokens(text: str | None) -> list[str]:
    runs = groupby(
        (text or "").lower(),
        lambda char: char == "_" or unicodedata.category(char)[0] in "LN",
    )
    return ["".join(run) for is_token, run in runs if is_token]


def keywords(text: str | None, stop_words: Iterable[str] = STOP_WORDS) -> list[str]:
    return [
        token for token in tokens(text) if "_" not in token and token not in stop_words
    ]


def sentiment(text: str | None) -> float:
    text = text or ""
    cased_words = [
        word
        for token in re.split(r"[^\S\x1c-\x1f]", text)
        if (word := token.strip(string.punctuation))
    ]
    words = [word.lower() for word in cased_words]
    total = Fraction(0)
    for i, word in enumerate(words):
        valence = Fraction(str(VALENCES.get(word, 0)))
        sign = _sign(valence)
        modifiers = [MODIFIERS.get(prev_word) for prev_word in words[max(0, i - 3) : i]]
        valence += (
            sign
            * Fraction("0.293")
            * ((modifiers[-1:] == ["booster"]) - (modifiers[-1:] == ["damper"]))
        )
        if (
            _has_unicode_category(cased_words[i], "Lu")
            and not _has_unicode_category(cased_words[i], "Ll")
            and _has_unicode_category(text, "Ll")
        ):
            valence += sign * Fraction("0.733")
        if "negator" in modifiers:
            valence *= Fraction("-0.74")
        if "but" in words:
            valence *= Fraction(1, 2) if i < words.index("but") else Fraction(3, 2)
        total += valence
    total += _sign(total) * Fraction("0.292") * min(4, text.count("!"))
    return round(total / math.sqrt(total * total + 15), 4)


def parse_review_line(text: str) -> tuple | None:
    """Parse a JSON line into the nine review fields, or return None if it is malformed."""

    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        record, _ = json.JSONDecoder(parse_constant=reject_constant).raw_decode(
            text.lstrip()
        )
    except ValueError:
        return None
    if not isinstance(record, dict):
        return None

    def get_text(name: str):
        value = record.get(name)
        return (
            value
            if value is None or isinstance(value, str)
            else json.dumps(value, separators=(",", ":"))
        )

    def get_int(name: str):
        value = record.get(name)
        return value if type(value) is int and -(2**31) <= value < 2**31 else None

    stars = (
        float(record["stars"]) if type(record.get("stars")) in (int, float) else None
    )
    ids = map(get_text, ("review_id", "user_id", "business_id"))
    votes = map(get_int, ("useful", "funny", "cool"))
    return *ids, stars, *votes, get_text("text"), get_text("date")


def _sign(value: Fraction) -> int:
    return (value > 0) - (value < 0)


def _has_unicode_category(text: str, category: str) -> bool:
    return any(unicodedata.category(char) == category for char in text)
