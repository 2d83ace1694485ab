"""Find candidate secrets and extract the features a classifier uses to separate them from false positives."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

CONTEXT_CHARS = 48

# Keywords that indicate credentials, benign high-entropy values and placeholders, respectively.
SECRET_KEYWORDS = "password passwd pwd passphrase secret token key apikey credential credentials auth bearer".split()
BENIGN_KEYWORDS = "commit sha md checksum hash digest integrity etag uuid id revision version build trace".split()
PLACEHOLDER_KEYWORDS = (
    "example sample dummy fake placeholder changeme redacted your todo xxxx".split()
)

# Words that are common in identifiers and placeholders but rare in random strings.
DICTIONARY = (
    *SECRET_KEYWORDS,
    *PLACEHOLDER_KEYWORDS,
    *"""abstract access account admin application base buffer builder cache change class client code config
    connection context controller create data database default delete element enter environ error event factory false
    field file format from function handler header here http image index input insert instance item java length list
    local login manager message method model module name none null number object option path private process
    property provider proxy public read replace request required resource response result server service session
    setting state static store stream string system table test text time true type undefined update user util value
    view with write""".split(),
)

# Path patterns for tests, documentation, generated files and configuration, respectively.
PATH_PATTERNS = (
    r"test|spec|fixture|mock",
    r"\bdocs?\b|readme|example|sample|\.md$|\.rst$",
    r"lock|\.sum$|\.min\.|vendor|node_modules",
    r"\.env|conf|settings|credential|secret|\.ya?ml$|\.ini$|\.properties$",
)

# Candidate patterns in priority order. Capture group 1 is the candidate value.
PATTERNS = {
    "private_key": r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s*([A-Za-z0-9+/=][A-Za-z0-9+/=\s]{30,}[A-Za-z0-9+/=])",
    "url_password": r"://[^\s/:@]{1,64}:([^\s/@]{3,})@",
    "assignment": r"""[:=][ \t]{0,8}["']?([^\s"',;=&][^\s"',;&]{4,}[^\s"',;.&])""",
    "long_token": r"([A-Za-z0-9_+/-]{16,}(?:\.[A-Za-z0-9_-]{16,})*={0,2})",
}

_ISSUER_PREFIX = re.compile(
    r"A[KS]IA|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-|AIza|eyJ|npm_|hf_"
)
_PLAIN_WORDS = re.compile(r"[A-Z]?[a-z/-]+")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_KNOWN_WORD = re.compile("|".join(sorted(DICTIONARY, key=len, reverse=True)))
_CHAR_CLASS_PREDICATES = (str.islower, str.isupper, str.isdigit)

FEATURE_NAMES = (
    *(
        "length",
        "entropy",
        "lower_share",
        "upper_share",
        "digit_share",
        "symbol_share",
        "is_hex",
        "has_issuer_prefix",
    ),
    *("class_changes", "repeats", "steps", "dictionary_coverage", "is_reference"),
    *("in_tests", "in_docs", "in_generated", "in_config"),
    *("secret_word_before", "harmless_word_before", "placeholder_nearby", "kind"),
)


def find_candidate_spans(text: str) -> list[tuple[int, int, str]]:
    """Return ``(start, end, kind)`` for each candidate, resolving overlaps by ``PATTERNS`` priority."""
    spans, covered_mask = [], bytearray(len(text))
    for kind in PATTERNS:
        for start, end in _iter_match_spans(kind, text):
            if covered_mask.find(1, start, end) < 0:
                covered_mask[start:end] = b"\1" * (end - start)
                spans.append((start, end, kind))
    return sorted(spans)


def extract_features(
    text: str, start: int, end: int, kind: str, path: str
) -> list[float]:
    """Return the feature vector for one candidate, in ``FEATURE_NAMES`` order."""
    value = text[start:end]
    char_classes = [
        next(
            (
                index
                for index, predicate in enumerate(_CHAR_CLASS_PREDICATES)
                if predicate(char)
            ),
            len(_CHAR_CLASS_PREDICATES),
        )
        for char in value
    ]
    codepoint_deltas = [ord(right) - ord(left) for left, right in zip(value, value[1:])]
    preceding_words = _words_before(text, start)
    context = text[max(0, start - CONTEXT_CHARS) : end + CONTEXT_CHARS].lower()
    features = (
        len(value),
        -sum(
            n / len(value) * math.log2(n / len(value)) for n in Counter(value).values()
        ),
        *(
            char_classes.count(index) / len(value)
            for index in range(len(_CHAR_CLASS_PREDICATES) + 1)
        ),
        not value.lower().strip("0123456789abcdef"),
        bool(_ISSUER_PREFIX.match(value)),
        sum(left != right for left, right in zip(char_classes, char_classes[1:]))
        / len(codepoint_deltas),
        codepoint_deltas.count(0) / len(codepoint_deltas),
        codepoint_deltas.count(1) / len(codepoint_deltas),
        sum(map(len, _KNOWN_WORD.findall(value.lower()))) / len(value),
        bool(re.search(r"^[$<{%]|[(\[]", value)),
        *(bool(re.search(pattern, path.lower())) for pattern in PATH_PATTERNS),
        _keyword_proximity(preceding_words, SECRET_KEYWORDS),
        _keyword_proximity(preceding_words, BENIGN_KEYWORDS),
        any(word in context for word in PLACEHOLDER_KEYWORDS),
        list(PATTERNS).index(kind),
    )
    return list(map(float, features))


def _iter_match_spans(kind: str, text: str) -> Iterator[tuple[int, int]]:
    pattern = re.compile(PATTERNS[kind])
    if kind != "assignment":
        matches = pattern.finditer(text)
        yield from (
            match.span(1)
            for match in matches
            if kind != "long_token" or not _PLAIN_WORDS.fullmatch(match[1])
        )
        return
    last_match_end = 0
    for separator in re.finditer("[:=]", text):
        follows_keyword = separator.start() >= last_match_end and _keyword_proximity(
            _words_before(text, separator.start())[-2:], SECRET_KEYWORDS
        )
        if follows_keyword and (match := pattern.match(text, separator.start())):
            last_match_end = match.end()
            yield match.span(1)


def _words_before(text: str, position: int) -> list[str]:
    line = text[max(0, position - CONTEXT_CHARS) : position].rpartition("\n")[2]
    return [word.lower() for word in _WORD.findall(line)]


def _keyword_proximity(words: list[str], keywords: list[str]) -> float:
    """Return 1 if the last word is a keyword, 1/2 if the second to last is, and so on, or 0 if none is."""
    return next(
        (
            1 / distance
            for distance, word in enumerate(reversed(words), 1)
            if word in keywords
        ),
        0.0,
    )
