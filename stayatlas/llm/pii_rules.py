"""Rule-based detection of PII and other identifiers in a single text.

Every rule runs in linear time, even on adversarial input. Spans are code point offsets with an
exclusive end.
"""

import re
import string
from collections.abc import Iterator

Span = tuple[int, int]

_ALPHANUMERIC = string.ascii_letters + string.digits
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_ADDRESS = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_DIGIT_GROUPS = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IDENTIFIER_TAIL = re.compile(
    r"[0-9@_](?:(?<=[0-9])|(?=[A-Za-z0-9]))[A-Za-z0-9@_./-]*+"
)
_IDENTIFIER_SEPARATORS = "_./-"
_MIN_IDENTIFIER_LENGTH = 5


def emails(text: str) -> Iterator[Span]:
    # Match the domain first: trying every character as the start of the local part is quadratic.
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_ALPHANUMERIC + "._%+-")
        )
        if start < domain.start():
            yield start, domain.end()
        min_start = domain.end() if start < domain.start() else domain.start()


def ip_addresses(text: str) -> Iterator[Span]:
    for match in _IP_ADDRESS.finditer(text):
        if all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match[0].split(".")):
            yield match.span()


def card_numbers(text: str) -> Iterator[Span]:
    """Yield spans of 13 to 19 digits, optionally grouped, that pass the Luhn check."""
    for match in _DIGIT_GROUPS.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19:
            doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
            if (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0:
                yield match.span()


def phone_numbers(text: str) -> Iterator[Span]:
    for match in _PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, match[0])) <= 15:
            yield match.span()


def identifiers(text: str) -> Iterator[Span]:
    """Yield spans of five or more letters, digits and separators that contain a digit, @ or _."""
    min_start = 0
    for match in _IDENTIFIER_TAIL.finditer(text):
        start = min_start + len(
            text[min_start : match.start()].rstrip(
                _ALPHANUMERIC + _IDENTIFIER_SEPARATORS
            )
        )
        start = match.start() - len(
            text[start : match.start()].lstrip(_IDENTIFIER_SEPARATORS)
        )
        end = match.start() + len(match[0].rstrip(_IDENTIFIER_SEPARATORS))
        min_start = match.end()
        if end - start >= _MIN_IDENTIFIER_LENGTH:
            yield start, end


RULES = {
    "email": emails,
    "ip": ip_addresses,
    "card": card_numbers,
    "phone": phone_numbers,
}
