"""Replace personally identifiable information (PII) with keyed, format-preserving pseudonyms.

Each valid value is permuted within the valid values of its type: a card number maps to another with a correct check
digit, and a date to another valid date. With the same key, equal values get the same pseudonym across documents and
runs, distinct values never collide, and no mapping table is stored or shuffled.
"""

import re
import string
from collections.abc import Callable, Iterable
from datetime import date
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillhouse.llm.batches import with_text_columns
from tillhouse.llm.feistel import FeistelCipher

# The supported date range, used both for validation and as the permutation domain.
_DATE_ORDINALS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
_MONTHS = "January February March April May June July August September October November December".split()

# Valid IPv4 octet values, keyed by number of digits.
_OCTET_RANGES = {1: range(10), 2: range(10, 100), 3: range(100, 256)}

_NATIONAL_DIGITS = 10


def pseudonymize(docs: DataFrame, key: bytes, day_first: bool = True) -> DataFrame:
    """Replace PII in ``text`` and add ``pseudonyms``, listing the kind, start and stop of each replacement.

    Supports email addresses, IBANs, payment cards, US social security numbers, IPv4 addresses, dates and phone
    numbers. Separators are preserved, as is length, except in dates with a month name or without leading zeros.
    Offsets are in code points of the output text. ``day_first`` controls how ambiguous dates like 03/04/2020 are parsed.

    Anyone with the ``key`` can reverse the replacement. Texts without PII and candidates that fail validation
    are left unchanged. A null text stays null and has no pseudonyms.
    """
    if not key:
        raise ValueError("pseudonyms need a key")
    schema = "text string, pseudonyms array<struct<kind:string, start:int, stop:int>>"
    return with_text_columns(
        docs, schema, lambda: _Pseudonymizer(FeistelCipher(key), day_first)
    )


def _replace_alphanumeric(written: str, replacements: Iterable[str]) -> str:
    """Replace the letters and digits of ``written`` with ``replacements``, preserving separators."""
    replacement_iter = iter(replacements)
    return "".join(
        next(replacement_iter) if char.isalnum() else char for char in written
    )


def _extract_alphanumeric(written: str) -> str:
    return "".join(filter(str.isalnum, written))


def _permute_characters(
    cipher: FeistelCipher,
    chars: str,
    tweak: str,
    is_valid: Callable[[str], bool] = lambda _: True,
) -> str:
    """Encrypt ``chars``, mapping digits to digits and letters to uppercase letters."""
    alphabets = [
        string.digits if char.isdigit() else string.ascii_uppercase for char in chars
    ]
    return "".join(
        cipher.permute_symbols(
            chars.upper(),
            alphabets,
            tweak,
            lambda permuted: is_valid("".join(permuted)),
        )
    )


def _pseudonymize_email(cipher: FeistelCipher, written: str) -> str:
    address, _, tld = written.rpartition(".")
    chars = _extract_alphanumeric(address)
    permuted = _permute_characters(cipher, chars, "email")
    case_preserved = (
        new if old.isupper() else new.lower() for old, new in zip(chars, permuted)
    )
    return f"{_replace_alphanumeric(address, case_preserved)}.{tld}"


def _iban_check_digits(country: str, account: str) -> str:
    return f"{98 - int(''.join(str(int(char, 36)) for char in f'{account}{country}00')) % 97:02}"


def _pseudonymize_iban(cipher: FeistelCipher, written: str) -> str | None:
    chars = _extract_alphanumeric(written)
    country = chars[:2]
    check_digits = chars[2:4]
    account = chars[4:]
    if len(account) < 11 or check_digits != _iban_check_digits(country, account):
        return None
    account = _permute_characters(cipher, account, f"iban {country}")
    return _replace_alphanumeric(
        written, country + _iban_check_digits(country, account) + account
    )


def _luhn_digit(digits: str) -> str:
    digit_sums = (
        sum(divmod(int(digit) * (2 - position % 2), 10))
        for position, digit in enumerate(reversed(digits))
    )
    return str(-sum(digit_sums) % 10)


def _pseudonymize_card(cipher: FeistelCipher, written: str) -> str | None:
    """Pseudonymize a card number, preserving the first digit (the major industry identifier)."""
    digits = _extract_alphanumeric(written)
    if len(digits) < 13 or digits[-1] != _luhn_digit(digits[:-1]):
        return None
    payload = digits[0] + _permute_characters(cipher, digits[1:-1], f"card {digits[0]}")
    return _replace_alphanumeric(written, payload + _luhn_digit(payload))


def _is_ssn(digits: str) -> bool:
    return (
        "001" <= digits[:3] < "900"
        and digits[:3] != "666"
        and digits[3:5] != "00"
        and digits[5:] != "0000"
    )


def _pseudonymize_ssn(cipher: FeistelCipher, written: str) -> str | None:
    digits = _extract_alphanumeric(written)
    return (
        _replace_alphanumeric(
            written, _permute_characters(cipher, digits, "ssn", _is_ssn)
        )
        if _is_ssn(digits)
        else None
    )


def _pseudonymize_ipv4(cipher: FeistelCipher, written: str) -> str | None:
    parts = written.split(".")
    octets = list(map(int, parts))
    ranges = [_OCTET_RANGES[len(part)] for part in parts]
    if not all(octet in allowed for octet, allowed in zip(octets, ranges)):
        return None
    return ".".join(map(str, cipher.permute_symbols(octets, ranges, "ipv4")))


def _pseudonymize_phone(cipher: FeistelCipher, written: str) -> str | None:
    """Permute the last ten digits, so a number maps consistently with or without its country code."""
    digits = _extract_alphanumeric(written)
    if not 8 <= len(digits) <= 15:
        return None
    prefix_len = max(len(digits) - _NATIONAL_DIGITS, written.startswith("+"))
    return _replace_alphanumeric(
        written,
        digits[:prefix_len] + _permute_characters(cipher, digits[prefix_len:], "phone"),
    )


def _pseudonymize_date(
    cipher: FeistelCipher, written: str, day_first: bool
) -> str | None:
    parts = re.findall(r"\w+", written)
    if month_names := [part for part in parts if part.isalpha()]:
        field_orders = ["mdy" if parts[0] in month_names else "dmy"]
    else:
        field_orders = (
            ["ymd"]
            if len(parts[0]) == 4
            else ["dmy", "mdy"] if day_first else ["mdy", "dmy"]
        )

    for field_order in field_orders:
        fields = dict(zip(field_order, parts))
        try:
            month = _MONTHS.index(fields["m"]) + 1 if month_names else int(fields["m"])
            day_index = _DATE_ORDINALS.index(
                date(int(fields["y"]), month, int(fields["d"])).toordinal()
            )
        except ValueError:
            continue
        # Cycle-walk so that a date that only parses in the fallback field order maps to another such date.
        while True:
            day_index = cipher.permute(day_index, len(_DATE_ORDINALS), "date")
            new_date = date.fromordinal(_DATE_ORDINALS[day_index])
            if field_order == field_orders[0] or new_date.day > len(_MONTHS):
                break
        width = (
            2
            if fields["d"][0] == "0" or not month_names and min(map(len, parts)) == 2
            else 1
        )
        month = (
            _MONTHS[new_date.month - 1] if month_names else f"{new_date.month:0{width}}"
        )
        replacements = map(
            {"y": str(new_date.year), "m": month, "d": f"{new_date.day:0{width}}"}.get,
            field_order,
        )
        return re.sub(r"\w+", lambda _: next(replacements), written)
    return None


class _Pseudonymizer:
    def __init__(self, cipher: FeistelCipher, day_first: bool):
        month = "|".join(_MONTHS)
        # Candidate regex for each PII type, in priority order.
        patterns = {
            "email": r"\w[\w.%+-]{0,63}@(?:[A-Za-z\d-]{1,63}\.){1,8}[A-Za-z]{2,24}",
            "iban": r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?",
            "card": r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
            "ssn": r"\d{3}-\d\d-\d{4}",
            "ipv4": r"\d{1,3}(?:\.\d{1,3}){3}",
            "date": rf"\d{{4}}(?:[-/.]\d\d){{2}}|(?:(?:\d\d?[-/.]){{2}}|(?:{month}) \d\d?, |\d\d? (?:{month}) )\d{{4}}",
            "phone": r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+[1-9](?:[ .()-]{0,2}\d){7,14}",
        }
        self._replacers = {
            "email": _pseudonymize_email,
            "iban": _pseudonymize_iban,
            "card": _pseudonymize_card,
            "ssn": _pseudonymize_ssn,
            "ipv4": _pseudonymize_ipv4,
            "date": partial(_pseudonymize_date, day_first=day_first),
            "phone": _pseudonymize_phone,
        }
        self._cipher = cipher
        self._shapes = {
            kind: self._whole(pattern) for kind, pattern in patterns.items()
        }
        self._any_shape = self._whole("|".join(patterns.values()))

    @staticmethod
    def _whole(pattern: str) -> re.Pattern:
        """Compile ``pattern`` so it cannot match inside a longer word or number. A date may be followed by a time."""
        return re.compile(
            rf"(?<![A-Za-z\d])(?<!\d\.)(?:{pattern})(?:(?![A-Za-z\d]|\.\d)|(?=T\d\d:))",
            re.ASCII,
        )

    def _pseudonym_at(self, text: str, start: int) -> tuple[str, str, str] | None:
        """Return the kind, matched text and pseudonym of a valid value at ``start``, or None if there is none."""
        for kind, pattern in self._shapes.items():
            stop = len(text)
            while candidate := pattern.match(text, start, stop):
                if pseudonym := self._replacers[kind](self._cipher, candidate[0]):
                    return kind, candidate[0], pseudonym
                # A greedy match on space-separated groups may include the next word, so retry without the last group.
                stop = text.rfind(" ", start, candidate.end())
        return None

    def _rewrite(self, text: str) -> tuple[str, list[tuple[str, int, int]]]:
        chunks, spans = [], []
        last_end = position = offset_shift = 0
        while candidate := self._any_shape.search(text, position):
            start = candidate.start()
            position = start + 1
            if replacement := self._pseudonym_at(text, start):
                kind, original, pseudonym = replacement
                chunks += [text[last_end:start], pseudonym]
                spans.append(
                    (kind, start + offset_shift, start + offset_shift + len(pseudonym))
                )
                last_end = position = start + len(original)
                offset_shift += len(pseudonym) - len(original)
        return "".join([*chunks, text[last_end:]]), spans

    def __call__(self, texts: pa.Array) -> dict:
        candidate_mask = pc.match_substring_regex(texts, "[0-9@]").to_pylist()
        rewritten = [
            self._rewrite(text) if is_candidate else (text, [])
            for text, is_candidate in zip(texts.to_pylist(), candidate_mask)
        ]
        return dict(zip(("text", "pseudonyms"), zip(*rewritten)))
