"""High-confidence patterns, candidate generation and labeling functions for PII detection."""

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import regex

from tallyloom.llm.weak_supervision import NUM_FEATURE_BUCKETS

# Frequent given and family names in English, German, French and Spanish.
GIVEN_NAMES = """
    alice ana andreas anna anne antonio barbara bob carlos carmen charles claire daniel david
    elizabeth emily emma francisco françois hans isabel jacques james jane javier jean jennifer
    jessica john josé joseph juan julia jürgen karen klaus laura linda lisa luis manuel maria maría
    marie mark mary michael michel monika nathalie patricia paul peter petra philippe pierre richard
    robert sabine sarah sophie stefan susan thomas ursula william wolfgang
"""
FAMILY_NAMES = """
    anderson becker bernard brown davis doe dubois dupont durand fernández fischer garcia garcía
    gómez gonzález hernández hoffmann jackson johnson jones lee leroy lópez martin martínez meyer
    miller moore moreau müller pérez rodriguez rodríguez sánchez schmidt schneider schulz smith
    taylor thompson wagner weber williams wilson
"""

# Context words indicating that the value after them is not PII.
NON_PII_CUES = frozenset(
    "build chapter invoice isbn order release section serial sku ticket tracking version".split()
)

# Prefilter: the patterns below can only match lines that also match this one.
LINE_FILTER = r"[0-9@]|\p{Lu}\p{Ll}+ \p{Lu}\p{Ll}|[\[(]at[\])]"

_CONTEXT_CHARACTERS = 40
_CUE_WORDS = 3

_words = regex.compile(r"\p{L}+").findall
_find_digits = regex.compile("[0-9]").findall


def _is_ip(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    """Return whether the value has 14 to 19 digits and a valid Luhn checksum."""
    digits = [int(digit) for digit in reversed(_find_digits(value))]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and checksum % 10 == 0


def _is_phone(value: str) -> bool:
    return value[0] in "+(" and 10 <= len(_find_digits(value)) <= 15


def _is_iban(value: str) -> bool:
    """Return whether the IBAN check digits are valid under ISO 7064."""
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def _compile_matcher(pattern: str) -> Callable[[str], bool]:
    return regex.compile(pattern, regex.IGNORECASE).search


def _build_alternation(names: str) -> str:
    return f"(?:{'|'.join(names.split())})"


# Patterns treated as PII regardless of context. (*SKIP) is only there to keep the search linear.
HIGH_CONFIDENCE_PATTERNS = {
    "email": (
        regex.compile(r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(\.[A-Za-z0-9-]++)+"),
        bool,
    ),
    "ip": (regex.compile(r"[0-9]++(*SKIP)(\.[0-9]++){3}"), _is_ip),
    "card": (regex.compile(r"[0-9](?:[ -]?[0-9]++)++"), _is_card),
    "phone": (regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
}


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for a PII kind whose matches need to be classified.

    Attributes:
        pattern: High-recall regex that generates candidates.
        cues: Space-separated context words that typically precede a value.
        is_well_formed: Optional stricter format or checksum validator.
        has_known_start, has_known_end: Optional gazetteer checks on a value's prefix and suffix.
    """

    pattern: str
    cues: str
    is_well_formed: Callable[[str], bool] | None = None
    has_known_start: Callable[[str], bool] | None = None
    has_known_end: Callable[[str], bool] | None = None


KINDS = {
    "email": PiiKind(
        r"\b[\w.+-]{1,64}+ ?(?:\[at\]|\(at\)) ?[\w-]{1,63}+(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)+",
        "contact email mail write",
        has_known_end=_compile_matcher(r"\b(?:com|de|edu|es|fr|gov|io|net|org|uk)$"),
    ),
    "ip": PiiKind(
        r"\b(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}\b",
        "address client from host ip",
        has_known_start=_compile_matcher("^(?:[23]...|fe80|f[cd]..):"),
    ),
    "card": PiiKind(
        r"\b[0-9]{4}([ .-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}\b",
        "card carte credit karte mastercard tarjeta visa",
        _is_card,
    ),
    "phone": PiiKind(
        r"(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?|\b[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        "call cell fax mobile phone tel telefon teléfono téléphone",
        _is_phone,
    ),
    "iban": PiiKind(
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b",
        "account compte cuenta iban konto",
        _is_iban,
    ),
    "ssn": PiiKind(
        r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b",
        "security social ssn",
        _compile_matcher("^(?!000|666|9)...-(?!00)..-(?!0000)"),
    ),
    "birth_date": PiiKind(
        r"\b(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})\b",
        "birth birthday born dob geboren nacida nacido né née",
    ),
    "address": PiiKind(
        r"\b[0-9]{1,5}(?: \p{Lu}\p{Ll}{1,30}\b){2,3}",
        "address deliver lives resides ship",
        has_known_end=_compile_matcher(
            " (?:Ave|Avenue|Boulevard|Court|Drive|Lane|Rd|Road|St|Street)$"
        ),
    ),
    "name": PiiKind(
        r"\b(\p{Lu}\p{Ll}{1,30}+) (?!\1\b)\p{Lu}\p{Ll}{1,30}+\b",
        "dear dr frau herr madame monsieur mr mrs ms name señor señora signed",
        has_known_start=_compile_matcher(f"^{_build_alternation(GIVEN_NAMES)} "),
        has_known_end=_compile_matcher(f" {_build_alternation(FAMILY_NAMES)}$"),
    ),
}
_PATTERNS = {name: regex.compile(kind.pattern) for name, kind in KINDS.items()}


@dataclass(frozen=True)
class Candidate:
    """A candidate PII span within a line."""

    kind: str
    line: str
    start: int
    end: int

    @property
    def value(self) -> str:
        return self.line[self.start : self.end]

    @cached_property
    def words_before(self) -> list[str]:
        """The last few words before the span, lowercased and left-padded with empty strings."""
        left_context = self.line[max(self.start - _CONTEXT_CHARACTERS, 0) : self.start]
        return ([""] * _CUE_WORDS + _words(left_context.lower()))[-_CUE_WORDS:]

    def votes(self) -> list[int]:
        """Return the vote of each of `LABELERS`: 1 (PII), -1 (not PII) or 0 (abstain)."""
        labels = (labeler.judge(self) for labeler in LABELERS.values())
        return [0 if label is None else 1 if label else -1 for label in labels]

    def features(self) -> list[int]:
        """Return hashed features for the span's length, first and last word, and context words."""
        span_words = _words(self.value.lower()) or [""]
        words_after = _words(
            self.line[self.end : self.end + _CONTEXT_CHARACTERS].lower()
        ) or [""]
        values = [
            len(self.value),
            span_words[0],
            span_words[-1],
            *self.words_before[-2:],
            words_after[0],
        ]
        return [
            zlib.crc32(str(pair).encode()) % NUM_FEATURE_BUCKETS
            for pair in enumerate(values)
        ]


@dataclass(frozen=True)
class Labeler:
    """A labeling function (None means abstain) with its prior sensitivity and specificity."""

    judge: Callable[[Candidate], bool | None]
    sensitivity: float
    specificity: float


def _make_labeling_function(attribute: str) -> Callable[[Candidate], bool | None]:
    def label_candidate(candidate: Candidate) -> bool | None:
        predicate = getattr(KINDS[candidate.kind], attribute)
        return predicate and bool(predicate(candidate.value))

    return label_candidate


def _is_standalone(candidate: Candidate) -> bool:
    """Return True unless the candidate is part of a longer identifier, path or number."""
    left_context = candidate.line[max(candidate.start - 2, 0) : candidate.start]
    contexts = (left_context[::-1], candidate.line[candidate.end : candidate.end + 2])
    return not any(
        context[1:].isalnum() and context[0] in "-./_" for context in contexts
    )


def _has_preceding_cue(candidate: Candidate) -> bool:
    return any(
        cue in candidate.words_before for cue in KINDS[candidate.kind].cues.split()
    )


LABELERS = {
    "form": Labeler(_make_labeling_function("is_well_formed"), 0.85, 0.95),
    "boundary": Labeler(_is_standalone, 0.99, 0.3),
    "first_part": Labeler(_make_labeling_function("has_known_start"), 0.7, 0.98),
    "last_part": Labeler(_make_labeling_function("has_known_end"), 0.6, 0.98),
    "cue": Labeler(_has_preceding_cue, 0.6, 0.98),
    "impersonal_cue": Labeler(
        lambda c: NON_PII_CUES.isdisjoint(c.words_before), 0.99, 0.3
    ),
}


def find_high_confidence_spans(line: str) -> Iterator[tuple[str, int, int]]:
    """Yield (kind, start, end) for the valid leftmost matches of each high-confidence pattern."""
    for kind, (pattern, is_valid) in HIGH_CONFIDENCE_PATTERNS.items():
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(line)
            if is_valid(match[0])
        )


def generate_candidates(line: str) -> Iterator[Candidate]:
    """Yield candidate spans for each PII kind.

    Name matches can overlap, since any adjacent pair in a run of capitalised words may be a name.
    """
    for kind, pattern in _PATTERNS.items():
        for match in pattern.finditer(line, overlapped=kind == "name"):
            yield Candidate(kind, line, *match.span())
