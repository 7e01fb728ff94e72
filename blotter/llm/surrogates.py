"""Personal data replaced by surrogates of the same type and format.

Every entity found in a text becomes the next one in a keyed circular order of
all values that have its format, so none stays as it is: digits stay digits, letters keep their case and
script, separators stay.  One value always gets one surrogate, so mentions
in different places still belong together, and two values never share one.
A person is found after a form of address, or by a listed given name before
a family name, and then wherever the text repeats one of the names.
A candidate that is not a valid value of its type (an unusable address, a
name from the wrong list) counts as a collision and is passed over, which
keeps the mapping one-to-one.  No table of entities is needed, so the work
is one pass over the texts.
"""

from __future__ import annotations

import hmac
import re
import sys
import unicodedata
from collections.abc import Callable, Sequence
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that may replace each other, by script and case.
ALPHABETS = (
    "0123456789",
    "aeiouy", "bcdfghjklmnpqrstvwxz", "AEIOUY", "BCDFGHJKLMNPQRSTVWXZ",
    "àâäáãåèéêëìíîïòóôöõùúûüÿý", "ÀÂÄÁÃÅÈÉÊËÌÍÎÏÒÓÔÖÕÙÚÛÜÝ",
    "άέήίόύώ", "ΆΈΉΊΌΎΏ", "ъь", "ЪЬ",
    "αεηιουω", "βγδζθκλμνξπρσςτφχψ", "ΑΕΗΙΟΥΩ", "ΒΓΔΖΘΚΛΜΝΞΠΡΣΤΦΧΨ",
    "аеёиоуыэюя", "бвгджзйклмнпрстфхцчшщ", "АЕЁИОУЫЭЮЯ", "БВГДЖЗЙКЛМНПРСТФХЦЧШЩ",
)
HEX = ("0123456789abcdef",)
UPPER_HEX = ("0123456789ABCDEF",)
CODE = ("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",)

# Given names by gender and script; a surrogate comes from the same list.
GIVEN_NAMES = {
    ("female", "latin"): "Agnes Alice Amelia Anna Barbara Camille Carmen Catherine Charlotte Clara Elena Elizabeth Emily Emma "
    "Eva Hannah Helen Ingrid Isabel Jennifer Jessica Julia Karen Katharina Laura Linda Lisa Lucie Margaret Maria Marie Mary Monika "
    "Nora Olivia Patricia Petra Sabine Sarah Sofia Sophie Susan Teresa Ursula",
    ("male", "latin"): "Adam Alexander Andreas Anthony Antonio Carlos Charles Christopher Daniel David Edward Felix Frank "
    "George Henri Hans Jacob James Javier Jean John Joseph Juan Klaus Lucas Manuel Marco Mark Martin Matthew Michael Miguel Oliver "
    "Paul Peter Philippe Pierre Richard Robert Stefan Steven Thomas Victor William Wolfgang",
    ("female", "cyrillic"): "Анна Вера Дарья Елена Ирина Мария Ольга Софья",
    ("male", "cyrillic"): "Антон Борис Виктор Иван Олег Павел Пётр Сергей",
    ("female", "greek"): "Άννα Ελένη Ειρήνη Ζωή Κατερίνα Μαρία Σοφία",
    ("male", "greek"): "Αντώνης Γιώργος Δημήτρης Κώστας Νίκος Πέτρος",
}
# Forms of address that come before a name; they stay as they are.
TITLES = "Mrs Ms Miss Frau Madame Mme Señora Sra Госпожа Κυρία Mr Herr Monsieur Señor Sr Господин Κύριος Dr Prof".split()
# Offices that a form of address can stand before; they are no names.
OFFICES = "President Chairman Chairwoman Chair Speaker Chancellor Minister Secretary Director Judge Mayor Ambassador".split()

_LISTS = {name: (key, names.split()) for key, names in GIVEN_NAMES.items() for name in names.split()}
_TITLE = rf"\b(?:{'|'.join(TITLES)})\b"
_NAME = rf"(?!{_TITLE}|\b(?:{'|'.join(OFFICES)})\b)[^\W\d_a-zß-öø-ÿа-яёά-ώ][^\W\d_]+"

# Between the digit groups of a phone number.
_GAP = r"(?: ?[-/\u2011] ?|[ .\u00a0\u202f])"
_ABROAD = r"(?:\+|00 ?)"
# Not inside a longer number or date, nor the beginning of a date.
_FREE = r"(?<!\d[./-])(?!\d\d?[./-]\d\d?[./-](?:19|20)\d\d(?!\d))"
# Phone numbers by country or trunk prefix; each form fixes how many digits follow.
_PHONES = (
    # North America: 10 digits, or 7 within an area
    rf"{_FREE}(?:\+1{_GAP}?|1{_GAP})?\(?[2-9]\d\d\)?{_GAP}?[2-9]\d\d{_GAP}?\d{{4}}(?!\d)",
    rf"{_FREE}[2-9]\d\d[-\u2011]\d{{4}}(?!-?\d)",
    # France: 9 digits after the prefix
    rf"{_FREE}(?:{_ABROAD}33{_GAP}?(?:\(0\){_GAP}?)?|\(?0)[1-9]\)?(?:{_GAP}?\d\d){{4}}(?!\d)",
    # Spain: 9 digits, no trunk prefix
    rf"{_FREE}(?:{_ABROAD}34{_GAP}?)?(?:[6-9]\d\d(?:(?:{_GAP}?\d\d){{3}}|(?:{_GAP}?\d{{3}}){{2}})|[89]\d{_GAP}\d{{3}}(?:{_GAP}\d\d){{2}})(?!\d)",
    # Germany and others: an area code and one block, else any groups of 8 to 15 digits (9 to 12 with a trunk 0)
    rf"{_ABROAD}[1-9]\d{{0,2}}{_GAP}(?:\(0\){_GAP}?)?\(?\d{{2,5}}\)?{_GAP}\d{{5,9}}(?:-\d{{1,4}})?(?!\d)",
    rf"{_ABROAD}[1-9](?:{_GAP}?\(?\d\)?){{7,14}}(?<=\d\d)(?!\d)",
    rf"{_FREE}\(?0[1-9]\d{{1,4}}\)?{_GAP}\d{{5,8}}(?:-\d{{1,4}})?(?!\d)",
    rf"{_FREE}\(?0[1-9](?:\)?{_GAP}?\d){{7,10}}(?<=\d\d)(?!\d)",
    # Three groups, whatever the prefix
    r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|\d{2,4}[ .-])\d{3,4}[ .-]\d{3,4}(?!\d)",
)
# What a surrogate keeps of a phone number: the country code or the trunk 0.
_PREFIX = re.compile(r"(?:\+|00 ?)(?:\d{1,3}(?=\D)|\d)|\(?0|")

# Entities by type.  The named group ``v`` is what gets replaced.
PATTERNS = {
    # Numbers of books and orders name no person; they are found first and stay.
    "other": r"(?i:\b(?:isbn|issn)(?:-1[03])?:? ?[\dx][\dx -]*[\dx]\b|\b(?:order|invoice)(?: (?:no\.?|number|id))?[ :#]{1,2}[\d-]*\d(?![\d.]*\d))",
    "email": r"(?<![\w.+-])[\w.+-]+@[\w-]+(?:\.[\w-]+)+",
    "secret": r"(?i:\b(?:password|passwd|pwd|token|secret|api_?key)\b)\s*[=:]\s*[\"']?(?P<secret_v>[^\s\"']{6,})",
    "access_key": r"\bA[KS]IA[0-9A-Z]{16}\b",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[0-9A-Z]{4}){3,7}(?: ?[0-9A-Z]{1,3})?\b",
    "ip": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d.]*\d)",
    "ipv6": r"(?<![\w:.])(?=[a-zA-Z:]*\d)(?i:(?:[0-9a-f]{1,4}:){7}[0-9a-f]{1,4}|(?:[0-9a-f]{1,4}:){1,6}(?::[0-9a-f]{1,4}){1,6})(?![\w:])",
    "card": r"(?<![\d-])\d(?:[ -]?\d){12,18}(?![\d-]*\d)",
    "social_security": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-]*\d)",
    "phone": rf"(?<![\w+])(?=[+(\d])(?:{'|'.join(_PHONES)})",
    "person": rf"(?:{_TITLE}\.? )+(?P<person_v>{_NAME}(?:[ -]{_NAME}){{0,2}})",
    # Without a form of address, a listed given name and a family name.
    "full_name": rf"\b(?:{'|'.join(_LISTS)})(?: [A-Z]\.)?(?: {_NAME}){{1,2}}\b",
}
_ANY = re.compile("|".join(f"(?P<{kind}>{p})" for kind, p in PATTERNS.items()))
_PHONE = re.compile(PATTERNS["phone"])
# Texts with neither of these characters nor a form of address hold no entity.
_HINT = re.compile(r"[0-9@=:]")


def permute(key: bytes, tweak: str, number: int, size: int, back: bool = False) -> int:
    """Keyed one-to-one map of 0 .. size-1 onto itself (Feistel rounds), or its inverse."""
    if size < 2:
        return number
    half = (max(2, (size - 1).bit_length()) + 1) // 2
    mask = (1 << half) - 1

    def mix(r: int, part: int) -> int:
        return int.from_bytes(hmac.digest(key, f"{tweak}/{size}/{r}/{part}".encode(), "sha256")) & mask

    while True:
        left, right = number >> half, number & mask
        for r in range(6):
            if back:
                left, right = right ^ mix(5 - r, left), left
            else:
                left, right = right, left ^ mix(r, right)
        number = left << half | right
        if number < size:
            return number


def next_in_order(key: bytes, tweak: str, number: int, size: int) -> int:
    """The number after this one in a keyed circular order of 0 .. size-1."""
    return permute(key, tweak, (permute(key, tweak, number, size) + 1) % size, size, back=True)


@lru_cache(maxsize=None)
def _letters_like(c: str) -> str:
    """Letters of the same script and case, for those that no alphabet lists; other characters stay."""
    if not c.isalpha():
        return c

    def sort(x: str) -> tuple:
        return unicodedata.name(x, "").split(" ")[0], unicodedata.category(x), unicodedata.is_normalized("NFKC", x)

    # Unicode gives most scripts blocks of 128; ideographs and syllables have many.
    block = 1 << 16 if sort(c)[0] in ("CJK", "HANGUL") else 1 << 7
    first = ord(c) // block * block
    near = map(chr, range(first, min(first + block, sys.maxunicode + 1)))
    return "".join(x for x in near if sort(x) == sort(c) and not any(x in a for a in ALPHABETS))


def _next_choice(key: bytes, tweak: str, chosen: Sequence, places: Sequence[Sequence]) -> list:
    """The next in order of all ways to choose one item for each place."""
    number, size = 0, 1
    for item, items in zip(chosen, places):
        number, size = number * len(items) + items.index(item), size * len(items)
    number = next_in_order(key, tweak, number, size)
    out = []
    for items in reversed(places):
        number, digit = divmod(number, len(items))
        out.append(items[digit])
    return out[::-1]


def same_format(key: bytes, kind: str, value: str, alphabets: tuple[str, ...] = ALPHABETS) -> str:
    """The next value among all that have the same characters' kinds in the same places."""
    places = [next((a for a in alphabets if c in a), None) or _letters_like(c) for c in value]
    return "".join(_next_choice(key, f"{kind}/{''.join(a[0] for a in places)}", value, places))


def _walk(key: bytes, kind: str, value: str, valid: Callable[[str], bool], alphabets: tuple[str, ...] = ALPHABETS) -> str:
    """The next value in order that is as valid as this one (one-to-one among such values)."""
    wanted, out = valid(value), same_format(key, kind, value, alphabets)
    while valid(out) != wanted:
        out = same_format(key, kind, out, alphabets)
    return out


def _is_card(text: str) -> bool:
    digits = [int(c) for c in text if c.isdigit()][::-1]
    return sum(digits[::2]) % 10 == -sum(sum(divmod(2 * d, 10)) for d in digits[1::2]) % 10


def _iban_remainder(text: str) -> int:
    """What the check digits of a bank account number bring to 1."""
    code = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97


def _next_iban(key: bytes, value: str) -> str:
    """The next account number of the country, its check digits as valid as these."""
    if _iban_remainder(value) != 1:
        return value[:2] + _walk(key, "iban", value[2:], lambda x: _iban_remainder(value[:2] + x) == 1)
    account = same_format(key, "iban", value[4:])
    return f"{value[:2]}{98 - _iban_remainder(value[:2] + '00' + account):02}{account}"


def _is_address(text: str) -> bool:
    parts = text.split(".")
    return all(p == str(int(p)) and int(p) < 256 for p in parts) and parts[0] not in ("0", "127")


def _next_address(key: bytes, value: str) -> str:
    """The next usable address whose parts have as many digits."""
    parts = [int(p) for p in value.split(".")]
    places = [(range(10), range(10, 100), range(100, 256))[len(str(p)) - 1] for p in parts]
    while True:
        parts = _next_choice(key, f"ip/{[x[0] for x in places]}", parts, places)
        if _is_address(out := ".".join(map(str, parts))):
            return out


def _is_phone(code: str, rest: str) -> bool:
    return _PREFIX.match(code + rest)[0] == code and _PHONE.fullmatch(code + rest) is not None


def _name_part(key: bytes, name: str) -> str:
    if name in _LISTS:
        _, names = _LISTS[name]
        return names[next_in_order(key, "given/" + names[0], names.index(name), len(names))]
    return _walk(key, "name", name, lambda x: x in _LISTS)


@lru_cache(maxsize=100_000)
def surrogate(key: bytes, kind: str, value: str) -> str:
    """The replacement of one entity; equal values get equal, different ones different."""
    if kind == "email":
        local, _, domain = value.rpartition("@")
        # The reserved ending keeps mail to a surrogate from reaching anyone.
        return f"{same_format(key, 'local', local)}@{same_format(key, 'domain', domain)}.example"
    if kind == "access_key":
        return value[:4] + same_format(key, kind, value[4:], CODE)
    if kind == "secret" and re.fullmatch("[0-9a-f]+", value):
        return same_format(key, "hex", value, HEX)
    if kind == "iban":
        return _next_iban(key, value)
    if kind == "ipv6":
        return same_format(key, kind, value, UPPER_HEX if re.search("[A-F]", value) else HEX)
    if kind == "card":
        return _walk(key, kind, value, _is_card)
    if kind == "ip":
        return _next_address(key, value) if _is_address(value) else _walk(key, kind, value, _is_address)
    if kind == "phone":
        code = _PREFIX.match(value)[0]
        return code + _walk(key, kind + code, value[len(code) :], lambda x: _is_phone(code, x))
    if kind == "person":
        return re.sub(_NAME, lambda m: _name_part(key, m[0]), value)
    return same_format(key, kind, value)


def _mentions(text: str, found: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """Where names of the persons found stand again without a form of address."""
    names = {name for start, end, kind in found if kind == "person" for name in re.findall(_NAME, text[start:end])}
    if not names:
        return []
    name = f"(?:{'|'.join(sorted(names))})"
    again, out, at = re.compile(rf"\b{name}(?:[ -]{name})*\b"), [], 0
    for start, end, _ in [*found, (len(text), len(text), "")]:
        out += [(*m.span(), "person") for m in again.finditer(text, at, start)]
        at = end
    return out


def replace_entities(text: str, key: bytes) -> tuple[str, int]:
    """The text with all entities replaced, and how many there were."""
    if not _HINT.search(text) and not any(word in text for word in (*TITLES, *_LISTS)):
        return text, 0

    found = []
    for m in _ANY.finditer(text):
        kind = m.lastgroup.removesuffix("_v")
        span = m.span(f"{kind}_v" if f"{kind}_v" in _ANY.groupindex else kind)
        if kind != "other":
            found.append((*span, "person" if kind == "full_name" else kind))
    found = sorted(found + _mentions(text, found))
    out, at = [], 0
    for start, end, kind in found:
        out += [text[at:start], surrogate(key, kind, text[start:end])]
        at = end
    return "".join(out) + text[at:], len(found)


def pseudonymize(text: Column, key: str) -> Column:
    """Struct of ``text`` with surrogates and ``n_entities``, the number replaced.

    Whoever has ``key`` can link values across runs; another key gives other
    surrogates.  A null text stays null with no entities, and a text without
    entities comes back unchanged.
    """
    secret = key.encode()

    @F.arrow_udf(returnType="text string, n_entities long")
    def run(texts: pa.Array) -> pa.Array:
        done = [(None, 0) if t.as_py() is None else replace_entities(t.as_py(), secret) for t in texts]
        return pa.StructArray.from_arrays(
            [pa.array([t for t, _ in done], pa.string()), pa.array([n for _, n in done], pa.int64())],
            ["text", "n_entities"],
        )

    return run(text)
