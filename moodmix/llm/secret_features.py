"""Detection of candidate credentials, and feature extraction for classifying them."""

import math
import re
from collections import Counter
from collections.abc import Iterable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SECRET_NAME_PATTERN = (
    "(?i:passw(?:or)?d|pass(?:phrase|code)?|pwd|secret|token|key|credential)[sS]?"
)
# Group 1 captures the candidate: a private key, a password in a URL, a value after a credential
# keyword (in an assignment, a sentence, a CLI option or a tag), or any long token. The patterns
# favour recall, and are valid in both RE2 and Python.
_PATTERNS = (
    r"(-----BEGIN [A-Z ]{0,20}PRIVATE KEY[A-Z ]{0,9}-----"
    r"(?:\s{0,8}(?:[\w+/=\\]{16,}|[\w-]+: \S+))*(?:[\s\w+/=\\]{0,24}-----END [A-Z ]{1,40}-----)?)",
    r"://[^\s:/@]*:([^\s/@]{3,})@",
    _SECRET_NAME_PATTERN
    + r"""["']?[ \t]{0,40}[:=][=>]?[ \t]{0,40}["']?([^\s"',;]{6,})""",
    rf"(?:--?[\w-]{{0,20}}{_SECRET_NAME_PATTERN}|{_SECRET_NAME_PATTERN} (?i:is|was|to):?)"
    r""" ["']?([^\s"',;]{5,}[^\s"',;.])""",
    _SECRET_NAME_PATTERN + r">([^\s<]{6,})</",
    r"([\w+/-]{16,}(?:\.[\w-]{10,})*={0,2})",
)
_CONTEXT_CHARS = 48
SHORTEST_WORD, LONGEST_WORD = 4, 12

# Publicly documented credential prefixes of some major services.
_ISSUER_PREFIX = re.compile(
    r"A[KS]IA[A-Z0-9]{16}\b|AIza|eyJ|-----BEGIN"
    r"|(?i:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-|npm_|hf_)"
)
# Keywords that suggest a credential, a harmless identifier and a placeholder, respectively.
SECRET_CUES = (
    """password passwd pass passphrase passcode pwd secret token key apikey credential
    credentials bearer basic auth authorization""".split()
)
HARMLESS_CUES = (
    """commit sha md hash checksum digest integrity id uuid revision etag build public
    fingerprint""".split()
)
_PLACEHOLDER = re.compile(
    r"(?i)example|change.?me|your|xxxx|dummy|redacted|placeholder|\*{4}|^[$<{%]"
)
# Path categories: configuration, tests and documentation, and files that list checksums.
_PATH_KINDS = (
    re.compile(r"(?i)\.env|config|secret|credential|settings|deploy|\.pem"),
    re.compile(r"(?i)test|example|sample|fixture|docs?/|readme"),
    re.compile(r"(?i)lock|\.sum|checksum|changelog|\.svg"),
)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_ASSIGNMENT = re.compile(r"""[:=>][ \t]*["']?$""")
# Contexts that can precede a value: a URL username, any other part of a URL, a CLI option, a data
# URI prefix, a public key type, and the header or a line of an encoded block.
_CONTEXT_PATTERNS = tuple(
    re.compile(rf"(?:{pattern})\Z", re.IGNORECASE)
    for pattern in (
        r"://[^\s:/@]*:",
        r"(?:https?:|www\.|/)\S*",
        r"(?<!\S)--?[\w-]+ ",
        r"base64,",
        r"(?:ssh|ecdsa)-[\w-]+ ",
        r"(?:-----|[\w+/]{40})\s+",
    )
)
_END_OF_STATEMENT = re.compile(r"[;&\n]")
_STOP_WORDS = ("is", "was", "to")


class Candidate(NamedTuple):
    """A ``value`` with its ``before`` and ``after`` context, and its document's ``path``."""

    path: str
    before: str
    value: str
    after: str

    @classmethod
    def at(cls, path: str, text: str, start: int, stop: int) -> "Candidate":
        """Build a candidate from ``text[start:stop]`` and its surrounding context."""
        before = text[max(0, start - _CONTEXT_CHARS) : start]
        return cls(path, before, text[start:stop], text[stop : stop + _CONTEXT_CHARS])


def find_candidate_spans(texts: pa.Array) -> list[tuple[int, int, int]]:
    """Return ``(row, start, stop)`` spans by position, longest first on ties. Nulls are skipped."""
    spans = set()
    for pattern in _PATTERNS:
        rows = pc.indices_nonzero(pc.match_substring_regex(texts, pattern))
        for row, text in zip(rows.to_pylist(), texts.take(rows).to_pylist()):
            spans.update(
                (row, *match.span(1)) for match in re.finditer(pattern, text, re.ASCII)
            )
    return sorted(spans, key=lambda span: (span[0], span[1], -span[2]))


class FeatureExtractor:
    """Converts candidates to feature vectors, using a dictionary of common lowercase words."""

    def __init__(self, words: Iterable[str]):
        self._words = frozenset([*words, *SECRET_CUES, *HARMLESS_CUES])
        self._beginnings = frozenset(word[:SHORTEST_WORD] for word in self._words)
        bigrams = Counter(pair for word in self._words for pair in pairwise(word))
        self._unseen = math.log2(bigrams.total() + 1)
        self._surprise = {
            pair: self._unseen - math.log2(n + 1) for pair, n in bigrams.items()
        }

    def features(self, candidates: Iterable[Candidate]) -> np.ndarray:
        """Return one row per candidate: length, transitions, dictionary coverage, path, context."""
        return np.array(
            [
                [
                    len(value),
                    *self._transitions(value),
                    self._coverage(value.lower()),
                    bool(_PLACEHOLDER.search(value)),
                    bool(_ISSUER_PREFIX.match(value)),
                    *(bool(pattern.search(path)) for pattern in _PATH_KINDS),
                    *_context_features(before, after),
                ]
                for path, before, value, after in candidates
            ],
            float,
        )

    def _transitions(self, value: str) -> list[float]:
        """Compute character class ratios, transition rates, bigram surprisal and entropy."""
        size = max(len(value), 1)
        classes = [c.islower() + 2 * c.isupper() + 3 * c.isdigit() for c in value]
        letter_bigrams = [
            pair for pair in pairwise(value.lower()) if "".join(pair).isalpha()
        ]
        surprisal = sum(
            self._surprise.get(pair, self._unseen) for pair in letter_bigrams
        )
        return [
            *(classes.count(char_class) / size for char_class in range(4)),
            sum(prev != curr for prev, curr in pairwise(classes)) / size,
            sum(0 <= ord(curr) - ord(prev) <= 1 for prev, curr in pairwise(value))
            / size,
            surprisal / max(len(letter_bigrams), 1) / self._unseen,
            -sum(n / size * math.log2(n / size) for n in Counter(value).values()),
        ]

    def _coverage(self, value: str) -> float:
        """Return the fraction of characters covered by dictionary words."""
        n_covered = covered_end = 0
        for start in range(len(value)):
            if value[start : start + SHORTEST_WORD] not in self._beginnings:
                continue
            stops = range(
                min(start + LONGEST_WORD, len(value)), start + SHORTEST_WORD - 1, -1
            )
            stop = next((stop for stop in stops if value[start:stop] in self._words), 0)
            n_covered += max(0, stop - max(start, covered_end))
            covered_end = max(covered_end, stop)
        return n_covered / max(len(value), 1)


def _context_features(before: str, after: str) -> list[float]:
    statement_words = map(
        str.lower, _WORD.findall(_END_OF_STATEMENT.split(before.rstrip())[-1])
    )
    leading = [word for word in statement_words if word not in _STOP_WORDS][-3:]
    trailing = [word.lower() for word in _WORD.findall(after)[:2]]
    return [
        *(
            sum(word in cues for word in words)
            for cues in (SECRET_CUES, HARMLESS_CUES)
            for words in (leading[-1:], leading, trailing)
        ),
        bool(_ASSIGNMENT.search(before)),
        *(bool(pattern.search(before)) for pattern in _CONTEXT_PATTERNS),
    ]
