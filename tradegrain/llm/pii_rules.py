"""PII detection rules: regex patterns that find candidate spans, and labeling functions that vote on them."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

# Matches of these patterns are PII whenever they pass validation.
BASE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+",
    "card": r"[0-9](?:[\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

_CAPITALIZED_WORD = r"[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]{1,20}"
_SECRET_KEYWORDS = r"(?i:password|passwd|pwd|secret|token|api[_-]?key|access[_-]?key)"

# Matches of these patterns may be false positives. If a pattern has a capture group, that group is the span.
# All patterns behave the same in Python and RE2.
LOOSE_PATTERNS = (
    (
        "masked_email",
        r"\b[\w.+-]{1,64} ?[\[(](?i:at)[\])] ?[\w-]{1,63}(?:(?: ?[\[(](?i:dot)[\])] ?|\.)[\w-]{1,63})+",
    ),
    ("iban", r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b"),
    (
        "secret",
        r"\b(?:AKIA[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{30,}|xox[abprs]-[\w-]{10,}|sk[-_][\w-]{20,})\b",
    ),
    ("secret", _SECRET_KEYWORDS + r"""["']? ?[:=] ?["']?([\w/+=!#$%&*@-]{6,})"""),
    ("national_id", r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b"),
    (
        "birth_date",
        r"\b(?:[0-9]{1,2}[./][0-9]{1,2}[./](?:19|20)[0-9]{2}|(?:19|20)[0-9]{2}-[0-9]{2}-[0-9]{2})\b",
    ),
    (
        "local_phone",
        r"(?:\([0-9]{2,5}\) ?|\b[0-9]{2,5}[ ./-])[0-9]{3,4}[ .-]?[0-9]{3,4}\b",
    ),
    ("account", r"\b(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3})\b"),
    ("account", r"\b[0-9](?:[ -]?[0-9]){7,18}\b"),
    (
        "address",
        rf"\b[0-9]{{1,5}} (?:{_CAPITALIZED_WORD} ){{1,3}}(?:Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard|Way)\b",
    ),
    (
        "name",
        rf"\b(?:Mr|Mrs|Ms|Dr|Prof)\.? ({_CAPITALIZED_WORD}(?: {_CAPITALIZED_WORD}){{0,2}})",
    ),
    (
        "name",
        rf"(?:(?:Dear|Contact|Call|Ask) )?({_CAPITALIZED_WORD}(?: {_CAPITALIZED_WORD}){{1,2}})",
    ),
)

KINDS = tuple(dict.fromkeys([*BASE_PATTERNS, *(kind for kind, _ in LOOSE_PATTERNS)]))

# Gazetteers of common English, German, French and Spanish names, and of words that indicate a non-person entity.
GIVEN_NAMES = frozenset(
    "alice andrew anna anne antonio barbara bob carlos carmen charles claire daniel david elizabeth emily emma "
    "francisco george hans isabel jacques james jane javier jean jennifer jessica john josé joseph juan julia karen "
    "klaus laura linda lisa luis manuel maria marie mary matthew michael michel nicolas patricia paul peter pierre "
    "richard robert sabine sarah sophie stefan susan thomas ursula william wolfgang".split()
)
SURNAMES = frozenset(
    "anderson becker bernard brown clark davis doe dubois dupont durand fernández fischer garcia garcía gonzález "
    "harris hernández hoffmann jackson johnson jones lefebvre leroy lewis lópez martin martínez meyer miller moore "
    "moreau müller pérez robinson rodríguez sánchez schmidt schneider schulz smith taylor thompson wagner walker "
    "weber williams wilson".split()
)
NON_PERSON_WORDS = frozenset(
    "act airport bank church city college company corporation county foundation general group hospital inc institute "
    "international licence license ltd museum national park public river school software states street the united "
    "university version".split()
)

# Context words that indicate each kind of PII, and those that indicate a non-PII number.
CUE_WORDS = {
    kind: frozenset(words.split())
    for kinds, words in {
        "email masked_email": "contact correo courriel email mail reach write",
        "ip": "address client host ip login",
        "card account iban": "account card carte compte cuenta iban konto mastercard passport tarjeta visa",
        "phone local_phone": "call cell fax mobile phone tel telefon teléfono telephone téléphone",
        "secret": "apikey credentials key passwd password pwd secret token",
        "national_id": "insurance security ssn taxpayer",
        "birth_date": "birth birthday born dob geboren nacido naissance",
        "address": "address home live lives resides",
        "name": "contact dear dr frau herr madame monsieur mr mrs ms name patient prof regards señor señora",
    }.items()
    for kind in kinds.split()
}
NON_PII_CUES = frozenset(
    "build invoice isbn item order release section serial sku total tracking version".split()
)

_CONTEXT_CHARACTERS = 48
_CONTEXT_WORDS = 3

# These lookbehinds prevent a long non-matching run from being rescanned at every offset, which takes quadratic time.
_RUN_STARTS = {"email": r"(?<![A-Za-z0-9._%+-])", "ip": r"(?<![0-9])"}


class Candidate(NamedTuple):
    """A candidate PII span with its text and surrounding context. Offsets are in code points, end exclusive."""

    kind: str
    start: int
    end: int
    value: str
    before: str
    after: str

    @classmethod
    def at(cls, kind: str, text: str, start: int, end: int) -> Candidate:
        before = text[max(start - _CONTEXT_CHARACTERS, 0) : start]
        return cls(kind, start, end, text[start:end], before, text[end : end + 2])

    def preceding_words(self) -> list[str]:
        return re.findall(r"[^\W\d_]+", self.before.lower())[-_CONTEXT_WORDS:]


def base_spans(kind: str, pattern: str, text: str) -> Iterator[Candidate]:
    """Yield the valid leftmost non-overlapping matches of a base pattern. Invalid matches are not rescanned."""
    regex = re.compile(pattern)
    guarded_regex = re.compile(_RUN_STARTS.get(kind, "") + pattern)
    position = 0
    while match := regex.match(text, position) or guarded_regex.search(text, position):
        position = match.end()
        if _is_valid(kind, match.group()):
            yield Candidate.at(kind, text, *match.span())


def loose_spans(kind: str, pattern: str, text: str) -> Iterator[Candidate]:
    """Yield a candidate for each match of a loose pattern."""
    for match in re.finditer(pattern, text, re.ASCII):
        yield Candidate.at(kind, text, *match.span(match.lastindex or 0))


def _is_valid(kind: str, value: str) -> bool:
    if kind == "ip":
        return all(
            len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
            for octet in value.split(".")
        )
    digits = re.sub("[^0-9]", "", value)
    if kind == "card":
        return 13 <= len(digits) <= 19 and _passes_luhn(digits)
    return kind != "phone" or 9 <= len(digits) <= 15


def _passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) << (index % 2), 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def strict_format(span: Candidate) -> int:
    """Regex labeler: vote for spans whose format is unlikely to be anything but PII."""
    if span.kind == "secret":
        return int(
            bool(
                re.match(r"AKIA|gh._|xox.-|(?=.*[0-9])(?=.*[A-Za-z]).{12}", span.value)
            )
        )
    if span.kind == "local_phone":
        return int(
            bool(
                re.fullmatch(r"(\([0-9]{3}\) ?|[0-9]{3}-)[0-9]{3}-[0-9]{4}", span.value)
            )
        )
    return int(span.kind in (*BASE_PATTERNS, "masked_email", "national_id", "address"))


def check_digits(span: Candidate) -> int:
    """Regex labeler: vote for a valid IBAN or Luhn checksum and against an invalid one."""
    normalized = re.sub("[ -]", "", span.value)
    if span.kind == "iban":
        return (
            1
            if int(
                "".join(str(int(char, 36)) for char in normalized[4:] + normalized[:4])
            )
            % 97
            == 1
            else -1
        )
    if span.kind in ("card", "account") and len(normalized) >= 13:
        return 1 if _passes_luhn(normalized) else -1
    return 0


def fragment(span: Candidate) -> int:
    """Regex labeler: vote against substrings of a longer word or number."""
    return -bool(
        re.search(r"([^\W_]|[0-9][.,/-])\Z", span.before)
        or re.match(r"[^\W_]|[.,/-][0-9]", span.after)
    )


def filler(span: Candidate) -> int:
    """Regex labeler: vote against placeholders and spam (repeated words or characters, or plain-word "secrets")."""
    words = span.value.split()
    distinct_chars = set(filter(str.isalnum, span.value))
    is_plain_word = span.kind == "secret" and re.fullmatch(
        r"[A-Za-z][a-z_]*|[A-Z]+_[A-Z_]+", span.value
    )
    return -bool(
        len(distinct_chars) <= 1
        or is_plain_word
        or (span.kind == "name" and len(set(words)) < len(words))
    )


def given_name(span: Candidate) -> int:
    """Gazetteer labeler: vote for names with a common given name before the last word."""
    return int(
        span.kind == "name"
        and not GIVEN_NAMES.isdisjoint(span.value.lower().split()[:-1])
    )


def surname(span: Candidate) -> int:
    """Gazetteer labeler: vote for names that end with a common surname."""
    return int(span.kind == "name" and span.value.lower().split()[-1] in SURNAMES)


def impersonal_name(span: Candidate) -> int:
    """Gazetteer labeler: vote against names of organizations, places and products."""
    return -(
        span.kind == "name"
        and not NON_PERSON_WORDS.isdisjoint(span.value.lower().split())
    )


def announced(span: Candidate) -> int:
    """Context labeler: vote for spans preceded by a cue word for their kind, unless they are placeholders."""
    return int(
        not CUE_WORDS[span.kind].isdisjoint(span.preceding_words()) and not filler(span)
    )


def harmless_number(span: Candidate) -> int:
    """Context labeler: vote against numbers preceded by a non-PII cue word, such as "invoice"."""
    return -(
        span.value[-1].isdigit() and not NON_PII_CUES.isdisjoint(span.preceding_words())
    )


# A labeling function returns 1 (PII), -1 (not PII) or 0 (abstain).
Labeler = Callable[[Candidate], int]

LABELERS = (
    strict_format,
    check_digits,
    fragment,
    filler,
    given_name,
    surname,
    impersonal_name,
    announced,
    harmless_number,
)
