"""Patterns for candidate PII spans, and the labelers that vote on them.

A labeler returns 1 for PII, -1 for non-PII, or 0 to abstain. The regex labeler validates a
candidate's format and check digits, the gazetteer labeler looks it up in word lists, and the
context labeler checks the preceding words.
"""

import ipaddress
import re
import string
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

LABELERS = ("regex", "gazetteer", "context")
CONTEXT_CHARACTERS, CONTEXT_WORDS = 40, 3

# Common given names in English, French, German and Spanish.
GIVEN_NAMES = frozenset(
    "alice ana andrew anna anne antonio barbara bob carlos carmen charles claire daniel david "
    "elena elizabeth emily emma george hans helen james jane javier jean jennifer john jose joseph "
    "juan julia karen klaus laura linda lisa lucas luis maria marie mark mary matthew michael "
    "miguel olivia patricia paul peter pierre richard robert sarah sophie stefan susan thomas "
    "william".split()
)
# Words indicating that a capitalised phrase is not a person's name.
NON_PERSON_WORDS = frozenset(
    "airport avenue bank city college company corporation foundation hospital inc institute "
    "licence license ltd museum park public road school street university".split()
)
STREET_SUFFIXES = (
    "Avenue Ave Boulevard Blvd Court Drive Lane Ln Place Road Rd Street St Way".split()
)
# Card number and API key prefixes of well-known issuers, and common email top-level domains.
CARD_PREFIXES = ("2", "34", "35", "37", "4", "5", "6")
API_KEY_PREFIXES = (
    "AIza",
    "AKIA",
    "ASIA",
    "gho_",
    "ghp_",
    "github_pat_",
    "sk-",
    "sk_live_",
    "xox",
)
EMAIL_TLDS = ("com", "de", "edu", "es", "fr", "gov", "io", "net", "org", "uk")
# Context words that precede non-PII numbers and codes.
NON_PII_CUES = frozenset(
    "build checksum commit digest doi hash invoice isbn md order release revision sha sku "
    "version".split()
)
NAME_PREFIX_PATTERN = re.compile(
    r"\b(?:Dear|Dr|Frau|Herr|Mme|Mr|Mrs|Ms|Prof|Sr|Sra|[Nn]ame is)\.? $"
)
ASSIGNMENT_PATTERN = re.compile(r"""(?:[=:]\s*["']?|Bearer )$""")
LETTERS_PATTERN = re.compile(r"[^\W\d_]+")

Labeler = Callable[[str, str], int]


def _abstain(span: str, before: str) -> int:
    return 0


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one PII kind. Labelers receive a candidate's text and its left context.

    A candidate runs from the start of a ``pattern`` match to the end of its ``span`` group. Only
    texts containing one of ``triggers`` are searched. For base kinds, the ``regex`` labeler alone
    decides whether a candidate is PII.
    """

    name: str
    pattern: str
    cues: str
    regex: Labeler = _abstain
    gazetteer: Labeler = _abstain
    triggers: Sequence[str] = string.digits
    is_base: bool = False
    needs_cue: bool = False

    def candidates(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the start and end offsets of each candidate, from left to right."""
        matches = re.finditer(self.pattern, text)
        return (
            (match.start(), match.end("span")) for match in matches if match["span"]
        )

    def votes(self, span: str, before: str) -> list[int]:
        """Return one vote per labeler, in ``LABELERS`` order."""
        words = set(LETTERS_PATTERN.findall(before.lower())[-CONTEXT_WORDS:])
        has_cue = not words.isdisjoint(self.cues.split())
        has_negative_context = (
            not words.isdisjoint(NON_PII_CUES) or self.needs_cue and not has_cue
        )
        return [
            self.regex(span, before),
            self.gazetteer(span, before),
            has_cue - has_negative_context,
        ]


def _to_vote(condition: object) -> int:
    return 1 if condition else -1


def _extract_digits(span: str) -> list[int]:
    return [int(character) for character in span if character in string.digits]


def _passes_luhn(span: str, min_digits: int) -> bool:
    digits = _extract_digits(span)[::-1]
    doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return (
        min_digits <= len(digits) <= 19 and (sum(digits[::2]) + doubled_sum) % 10 == 0
    )


def _is_ipv4(span: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in span.split("."))


def _is_ipv6(span: str) -> bool:
    try:
        return not ipaddress.IPv6Address(span).is_reserved
    except ValueError:
        return False


def _is_iban(span: str) -> bool:
    rearranged = (span[4:] + span[:4]).replace(" ", "")
    return int("".join(str(int(character, 36)) for character in rearranged)) % 97 == 1


def _vote_phone_format(span: str, before: str) -> int:
    if len(_extract_digits(span)) > 11:
        return -1
    return int(bool(re.search(r"\b[2-9][0-9]{2}(\) ?|[.-])[0-9]{3}[.-]", span)))


def _vote_name_format(span: str, before: str) -> int:
    given_name, family_name = span.split()
    if given_name == family_name or NAME_PREFIX_PATTERN.search(f"{given_name} "):
        return -1
    return int(bool(NAME_PREFIX_PATTERN.search(before)))


def _vote_name_gazetteer(span: str, before: str) -> int:
    given_name, family_name = span.lower().split()
    return _to_vote(given_name in GIVEN_NAMES and family_name not in NON_PERSON_WORDS)


# In the first two patterns, the second alternative skips a run in which no match can start.
# Retrying at each character would take quadratic time in the length of the run.
KINDS = (
    PiiKind(
        "email",
        r"(?P<span>[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+)|[A-Za-z0-9._%+-]++",
        cues="contact email mail write",
        regex=lambda span, _: 1,
        gazetteer=lambda span, _: int(span.lower().endswith(EMAIL_TLDS)),
        triggers="@",
        is_base=True,
    ),
    PiiKind(
        "ip",
        r"(?P<span>[0-9]++(\.[0-9]++){3})|[0-9]++",
        cues="address client host ip server",
        regex=lambda span, _: _to_vote(_is_ipv4(span)),
        is_base=True,
    ),
    PiiKind(
        "card",
        r"(?P<span>[0-9](?:[ -]?[0-9])+)",
        cues="card credit debit mastercard visa",
        regex=lambda span, _: _to_vote(_passes_luhn(span, 16)),
        gazetteer=lambda span, _: span.startswith(CARD_PREFIXES) - 1,
        is_base=True,
    ),
    PiiKind(
        "phone",
        r"(?P<span>\+[0-9][ ().0-9-]+[0-9])",
        cues="call fax mobile phone tel telephone",
        regex=lambda span, _: _to_vote(8 <= len(_extract_digits(span)) <= 15),
        is_base=True,
    ),
    PiiKind(
        "address",
        rf"\b(?P<span>[0-9]{{1,5}} (?:[A-Z][a-z]+ ){{1,3}}(?:{'|'.join(STREET_SUFFIXES)}))\b",
        cues="address at deliver live lives ship",
        regex=lambda span, _: _to_vote(span[0] != "0"),
    ),
    PiiKind(
        "bank_account",
        r"\b(?P<span>[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b",
        cues="account bank iban transfer",
        regex=lambda span, _: _to_vote(_is_iban(span)),
    ),
    PiiKind(
        "birth_date",
        r"\b(?P<span>[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})\b",
        cues="birth birthday born dob geboren nacida nacido né née",
        needs_cue=True,
    ),
    PiiKind(
        "ipv6",
        r"(?<![\w:])(?P<span>[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){2,7})(?![\w:])",
        cues="address client host ip ipv server",
        regex=lambda span, _: _to_vote(_is_ipv6(span)),
        triggers=":",
    ),
    PiiKind(
        "local_phone",
        r"(?<![\w-])(?P<span>(?:\+1[ -])?(?:\([0-9]{3,4}\) ?|[0-9]{3,4}[ .-])"
        r"[0-9]{3,4}[ .-][0-9]{4})(?![\w-])",
        cues="call fax mobile phone tel telephone",
        regex=_vote_phone_format,
    ),
    PiiKind(
        "name",
        r"[A-Z](?<!\w.)(?=(?P<span>[a-z]++ [A-Z][a-z]++)\b)",
        cues="author contact dear dr mr mrs ms name patient regards signed sincerely",
        regex=_vote_name_format,
        gazetteer=_vote_name_gazetteer,
        triggers=" ",
    ),
    PiiKind(
        "national_id",
        r"(?<![\w-])(?P<span>[0-9]{3}-[0-9]{2}-[0-9]{4})(?![\w-])",
        cues="security social ssn taxpayer",
        regex=lambda span, _: _to_vote(not re.search("^(000|666|9)|-00-|0000$", span)),
    ),
    PiiKind(
        "payment_card",
        r"\b(?P<span>[0-9]{4}([ -]?)(?:[0-9]{4}\2[0-9]{4}\2[0-9]{4}|[0-9]{6}\2[0-9]{5}))\b",
        cues="amex card credit debit mastercard visa",
        regex=lambda span, _: _to_vote(
            _passes_luhn(span, 15 if span[0] == "3" else 16)
        ),
        gazetteer=lambda span, _: span.startswith(CARD_PREFIXES) - 1,
    ),
    PiiKind(
        "secret",
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?P<span>[A-Za-z0-9_-]{20,}+)(?!\w)",
        cues="apikey auth bearer credential key passwd password secret token",
        regex=lambda span, before: int(bool(ASSIGNMENT_PATTERN.search(before)))
        - (len(set(span)) < 11),
        gazetteer=lambda span, _: int(span.startswith(API_KEY_PREFIXES)),
    ),
    PiiKind(
        "spelled_email",
        r"(?<![\w.-])(?P<span>[\w.-]++(?: ?[\[(]at[\])] ?| at )[\w-]++"
        r"(?:(?: ?[\[(]dot[\])] ?| dot )[\w-]++)+)",
        cues="contact email mail reach write",
        regex=lambda span, _: int("[" in span or "(" in span),
        gazetteer=lambda span, _: _to_vote(
            LETTERS_PATTERN.findall(span.lower())[-1] in EMAIL_TLDS
        ),
        triggers=(" dot ", "[dot]", "(dot)"),
    ),
)
